"""Numbers in messages keep the spelling they were sent with."""

from conftest import records

from medroute.operators.dispensations import coercions, with_dispensation
from medroute.operators.headers import with_headers

LONG = "123456789012345678901234567890123456789012"


def test_header_numbers_as_written(spark):
    spellings = ["12.50", "1e2", "-0", "0", "7", LONG, "12345678901234567890", "true"]
    texts = [f'{{"note": "\\"mflCode\\": 1.0", "msh": {{"hmisCode" : {n}, "mflCode":"1.50", "messageId": {n}}}}}' for n in spellings]
    out = with_headers(records(spark, texts)).orderBy("offset").collect()
    assert [r["hmis_code"] for r in out] == spellings
    assert [r["message_id"] for r in out] == spellings
    assert {r["mfl_code"] for r in out} == {"1.50"}


def test_malformed_numbers_stay_errors(spark):
    texts = [f'{{"msh": {{"hmisCode": {n}, "mflCode": 1.0}}}}' for n in ("012", "1.", ".5", "+1", "NaN")]
    assert not any(r["parse_ok"] for r in with_headers(records(spark, texts)).collect())


def test_quantities_as_written(spark):
    spellings = ["12.50", "12.0", "1e2", '"12"', '""', "5"]
    drugs = ", ".join(f'{{"quantityDispensed": {n}, "unitQuantityPerDose": 1.50}}' for n in spellings)
    text = f'{{"msh": {{"messageId": "m"}}, "dispensedDrugs": [null, {drugs}]}}'
    out = coercions(with_dispensation(records(spark, [text]))).orderBy("position").collect()
    assert [(r["position"], r["written"], r["value"]) for r in out] == [
        (1, "12.50", 12.0), (2, "12.0", 12.0), (3, "1e2", 100.0), (4, '"12"', 12.0), (5, '""', None)]
