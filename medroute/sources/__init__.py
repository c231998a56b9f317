"""Sources: Parquet dumps and Kafka topics as record frames, subscriptions,
decoding, de-duplication and consumer-group positions."""
