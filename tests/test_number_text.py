"""Numbers in text fields keep their spelling; integers keep their range."""

from runlens.operators.normalize import normalize_events
from runlens.sources import tables as S


def test_number_fields(spark):
    # Made-up run lines for the test.
    values = ["1.10", "1.0", "1e3", "1e400", "0.12345678901234567890123", '"1.10"', "7"]
    rows = [(k, "c/2024/01/01", f'{{"event": {{"pmversion": {v}, "playtime": -2147483648}}}}') for k, v in enumerate(values)]
    rows.append((99, "README", '{"event": {"pmversion": "x"}}'))
    got = {r.line_id: r for r in normalize_events(spark.createDataFrame(rows, S.RUN_LINES_SCHEMA)).collect()}
    assert [got[k].pmversion for k in range(len(values))] == [v.strip('"') for v in values]
    assert got[0].playtime == -2147483648
    assert got[99].year is None
