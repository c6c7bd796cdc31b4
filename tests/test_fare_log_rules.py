"""Validation of legacy log lines, on lines built by the test."""

from decimal import Decimal

from railprice.schema import FARE_LOG_HEADER
from railprice.sources import fare_logs

SCHEMA = "log_file STRING, line_no BIGINT, line STRING"


def classify(spark, rows):
    return {(r["log_file"], r["line_no"]): r for r in
            fare_logs.classify_log_lines(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_lines_are_typed_or_quarantined(spark):
    good = "a.csv"
    rows = [
        (good, 1, FARE_LOG_HEADER + "\r"),
        (good, 2, "08:10, Madrid ,10:45,Barcelona,2h35,155,37.5,Ouigo,2025-03-02,2025-03-01,Ouigo\r"),
        (good, 3, "08:10,Madrid,10:45,Barcelona,NAh00,NA,NA,N/A,2025-03-02,2025-03-01,Renfe"),
        (good, 4, ""),
        (good, 5, "08:10,Madrid,10:45"),
        (good, 6, "25:10,Madrid,10:45,Barcelona,2h35,155,37.5,Ouigo,2025-03-02,2025-03-01,Ouigo"),
        (good, 7, "08:10,Madrid,10:45,Barcelona,2h35,155,37.555,Ouigo,2025-03-02,2025-03-01,Ouigo"),
        (good, 8, "08:10,Madrid,10:45,Barcelona,2h35,155,37,Ouigo,2025-02-30,2025-03-01,Ouigo"),
        (good, 9, "08:10,Madrid,10:45,Barcelona,-984,-984,37,Alvia,2025-03-02,2025-03-01,Iryo"),
        ("b.csv", 1, "departure_time,arrival_time"),
        ("b.csv", 2, "08:10,Madrid,10:45,Barcelona,2h35,155,37.5,Ouigo,2025-03-02,2025-03-01,Ouigo"),
    ]
    out = classify(spark, rows)
    ok = out[(good, 2)]
    assert ok["outcome"] == "accepted" and ok["departure_station"] == "Madrid"
    assert ok["price"] == Decimal("37.50") and ok["scrapping_web"] == "Ouigo"
    missing = out[(good, 3)]
    assert missing["outcome"] == "accepted" and missing["price"] is None
    assert missing["duration_min_clean"] is None and missing["train_company"] is None
    assert missing["duration_raw"] == "NAh00"
    assert out[(good, 1)]["outcome"] == "header"
    assert out[(good, 4)]["reason"] == "empty"
    assert out[(good, 5)]["reason"] == "field_count"
    for n in (6, 7, 8, 9):
        assert out[(good, n)]["reason"] == "bad_value", n
    assert out[("b.csv", 1)]["reason"] == "bad_header"
    assert out[("b.csv", 2)]["reason"] == "bad_header"


def test_file_summary(spark):
    rows = [("a.csv", 1, FARE_LOG_HEADER), ("a.csv", 2, ""),
            ("a.csv", 3, "08:10,Madrid,10:45,Barcelona,2h35,155,37.5,Ouigo,2025-03-02,2025-03-01,Ouigo\r")]
    summary = fare_logs.log_file_validation(spark.createDataFrame(rows, SCHEMA)).first()
    assert (summary["header_ok"], summary["data_lines"], summary["accepted"], summary["rejected"],
            summary["crlf"]) == (True, 2, 1, 1, True)
