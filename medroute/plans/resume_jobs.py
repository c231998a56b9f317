"""Going on where the consumer groups stopped.

A run processes what a group has not read yet, stores the outputs and only
then the group's new positions, all in one folder, the store.  The next run
with that store starts from there.  A run that fails before it has stored the
positions is repeated by the next one, whose outputs are not stored twice.
Runs on one store must follow one another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from medroute.operators import prime as P
from medroute.operators import routing as R
from medroute.operators import sinks as K
from medroute.operators.dispensations import with_dispensation
from medroute.plans import flows
from medroute.plans.prime_jobs import AsOf
from medroute.session import run_dir
from medroute.settings import FlowSettings
from medroute.sources import commits as C
from medroute.sources.records import distinct_records
from medroute.sources.tables import OFFSET_COMMITS, read_table

PROGRESS_COLUMNS = ["group_id", "topic", "partition", "position_before", "processed", "position_after"]
_PROGRESS_SCHEMA = StructType([StructField(c, t) for c, t in zip(
    [*PROGRESS_COLUMNS, "run"],
    [StringType(), StringType(), IntegerType(), LongType(), LongType(), LongType(), LongType()])])


def _inputs(spark: SparkSession, tables_dir: str, flow: str, settings: FlowSettings):
    """A flow's records, subscription and group."""
    if flow == "routing":
        records, sub = flows.routing_records(spark, tables_dir)
        return records, sub, sub.group_id or settings.routing_group
    records, sub = flows.prime_records(spark, tables_dir)
    return records, sub, sub.group_id or settings.prime_group


def _positions(spark: SparkSession, tables_dir: str, group: str, stored: DataFrame | None = None) -> DataFrame:
    logged = C.committed_positions(read_table(spark, tables_dir, OFFSET_COMMITS), group)
    return C.with_stored(logged, None if stored is None else stored.where(F.col("group_id") == group))


def catch_up(spark: SparkSession, tables_dir: str, store: str, as_of: AsOf = None, settings: FlowSettings = FlowSettings(),
             only: tuple[str, ...] = ("routing", "prime")) -> DataFrame:
    """Process what the groups of the flows ``only`` have not read, and store
    outputs and positions.  Returns this run's row per partition, read back."""
    stored = K.read_existing(spark, f"{store}/positions", _PROGRESS_SCHEMA)
    run = 1 if stored is None else (stored.agg(F.max("run")).first()[0] or 0) + 1
    done = []
    for flow in only:
        records, sub, group = _inputs(spark, tables_dir, flow, settings)
        positions = _positions(spark, tables_dir, group, stored)
        todo = C.unread(records, positions)
        if flow == "routing":
            out, schema = R.route(R.classify(todo, settings), flows.dead_letter_topic(sub, settings)), K.ROUTED_SCHEMA
        else:
            judged = flows.classified_prime(with_dispensation(todo), as_of, settings)
            out, schema = P.eligible(judged, flows.prime_topic(sub, settings)), K.PRIME_SCHEMA
        K.write_records(distinct_records(out, keys=K.RECORD), f"{store}/{flow}", schema, K.days_of(todo))
        done.append(C.progress(records, positions).withColumn("group_id", F.lit(group)))
    rows = reduce(DataFrame.unionByName, done).withColumn("run", F.lit(run).cast("long"))
    rows.select(*_PROGRESS_SCHEMA.names).coalesce(1).write.mode("append").parquet(f"{store}/positions")
    return K.read_table(spark, f"{store}/positions", _PROGRESS_SCHEMA).where(F.col("run") == run).select(*PROGRESS_COLUMNS)


def catch_up_and_commit(spark: SparkSession, tables_dir: str, store: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Both groups' progress in one run over everything they had not read."""
    return catch_up(spark, tables_dir, store or run_dir(spark, "catch_up"), as_of)


def _outputs_of_run(spark: SparkSession, store: str, flow: str, schema: StructType, done: DataFrame) -> DataFrame:
    before = done.select(F.col("topic").alias("source_topic"), "partition", "position_before")
    rows = K.read_table(spark, f"{store}/{flow}", schema).join(F.broadcast(before), ["source_topic", "partition"])
    return rows.where(F.col("position_before").isNull() | (F.col("offset") >= F.col("position_before")))


def resume_routing(spark: SparkSession, tables_dir: str, store: str | None = None,
                   settings: FlowSettings = FlowSettings()) -> DataFrame:
    """Route the records that the routing group had not read, store and commit;
    returns their outputs."""
    store = store or run_dir(spark, "resume_routing")
    done = catch_up(spark, tables_dir, store, settings=settings, only=("routing",))
    return _outputs_of_run(spark, store, "routing", K.ROUTED_SCHEMA, done).select(*R.ROUTED_COLUMNS)


def resume_prime(spark: SparkSession, tables_dir: str, as_of: AsOf = None, store: str | None = None,
                 settings: FlowSettings = FlowSettings()) -> DataFrame:
    """Judge the dispensations that the prime group had not read, store and
    commit; returns the prime records among them."""
    store = store or run_dir(spark, "resume_prime")
    done = catch_up(spark, tables_dir, store, as_of, settings, only=("prime",))
    return _outputs_of_run(spark, store, "prime", K.PRIME_SCHEMA, done).select(*P.PRIME_COLUMNS)


def _next_commits(spark: SparkSession, tables_dir: str, flow: str) -> DataFrame:
    records, _, group = _inputs(spark, tables_dir, flow, FlowSettings())
    return C.next_commits(C.unread(records, _positions(spark, tables_dir, group)))


def next_routing_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, the offset the routing group commits once it has read everything."""
    return _next_commits(spark, tables_dir, "routing")


def next_prime_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, the offset the prime group commits after judging all
    unread dispensations, eligible or not."""
    return _next_commits(spark, tables_dir, "prime")
