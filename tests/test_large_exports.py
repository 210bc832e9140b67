"""Large export bodies, decoded in pieces. All rows are made up, and "large" starts at one byte here."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sharelens.sources.exports import raw_sales_records
from tests.builders import body, files_table, record

NAME, AT = "d/sales-2021-01-01.json", "2021-02-01"
TRICKY = ['Glob "},{" brin', '},{"acct_id":"x"', "back\\slash\\", "}", "Zentiräl", " [ ", ""]
RECORDS = [{**record(f"a{i}", TRICKY[i % len(TRICKY)], "2021-01-01", i), "lot": [{"no": i}, {"no": -i}]} for i in range(300)]


def _pieces(spark, files):
    return raw_sales_records(files_table(spark, files), large_body=1, piece_length=500)


@pytest.mark.parametrize("text", [body(RECORDS), json.dumps([json.dumps(RECORDS, indent=1)], ensure_ascii=False),
                                  json.dumps([json.dumps(RECORDS, separators=(",", ":"))]), body([])])
def test_pieces_give_the_rows_of_the_whole(spark, text):
    files = [(NAME, AT, text), (NAME, AT, text), (NAME, "2021-01-15", body(RECORDS[:9])), ("d/other.json", AT, body(RECORDS[:50]))]
    whole = raw_sales_records(files_table(spark, files)).collect()
    assert len(whole) == (300 if len(text) > 100 else 0) + 50
    assert sorted(map(repr, _pieces(spark, files).collect())) == sorted(map(repr, whole))


def test_pieces_are_decoded_in_several_tasks(spark):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put pieces as small as these in one task
    spark.conf.set(merging, "false")
    try:
        tasks = _pieces(spark, [(NAME, AT, body(RECORDS))]).select(F.spark_partition_id()).distinct()
        assert tasks.count() >= 4
    finally:
        spark.conf.set(merging, "true")


@pytest.mark.parametrize("spoil", [lambda t: t[:-1], lambda t: t[1:], lambda t: t + "[]", lambda t: t.replace('"a150"', '"a150', 1),
                                   lambda t: t.replace('}, {"acct_id": "a150"', '} {"acct_id": "a150"', 1)])
def test_malformed_text_anywhere_fails_naming_the_file(spark, spoil):
    with pytest.raises(PySparkException, match=NAME):
        _pieces(spark, [(NAME, AT, json.dumps([spoil(json.dumps(RECORDS))]))]).collect()
