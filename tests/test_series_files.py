"""Series written as text files and read back: no line lost, merged or added, whatever its text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featurelab.plans import series
from featurelab.sources import seriesfiles

# Texts made up for the test: separators, quotes, line ends and blanks inside fields.
TEXTS = ["Mar-97", " mar-97 ", "1984M07", "1984M13", 'say "Mar-97"', '"', "a\nb", "a\r\nb", "", None, "NA", "1,234", "-5.5", " 7 ", "\\", "#x", "\t", "é, ñ", "12 500"]


@pytest.mark.parametrize("separator", [",", " "])
def test_any_text_survives(spark, tmp_path, separator):
    rows = [(f"s{k}/x y", i * len(TEXTS) + j, a, b) for k in range(2) for i, a in enumerate(TEXTS) for j, b in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "series_name string, obs_id long, period_text string, value_text string").repartition(5)
    folder = str(tmp_path / "files")
    seriesfiles.write_series_files(df, folder, ["period_text", "value_text"], "obs_id", separator, F.lit("A title"))
    found = seriesfiles.read_series_files(spark, folder, ["period", "miles"], separator).collect()

    def plain(text):
        return "NA" if text is None else text.replace("\r\n", "\n")

    assert sorted((r.series_name, r.line_no, plain(r.period or ""), plain(r.miles or "")) for r in found) == sorted(
        (name, at + 1, plain(a), plain(b)) for name, at, a, b in rows)


def test_months_need_the_format_of_their_file(spark, tmp_path):
    rows = [("s", i, t, "1,000") for i, t in enumerate(["Mar-97", "1984M07", " sep-68 ", "Foo-01"])]
    df = spark.createDataFrame(rows, "series_name string, obs_id long, period_text string, value_text string")
    folder = str(tmp_path / "files")
    seriesfiles.write_series_files(df, folder, ["period_text", "value_text"], "obs_id", ",", F.lit("Month,Miles"))
    found = {f: [r.period for r in series.read_text_series(spark, folder, ",", f).orderBy("line_no").collect()] for f in ("Mon-YY", "YYYYMmm")}
    assert found == {"Mon-YY": [dt.date(1997, 3, 1), None, dt.date(2068, 9, 1), None], "YYYYMmm": [None, dt.date(1984, 7, 1), None, None]}
    assert {r.value for r in series.read_text_series(spark, folder, ",", "Mon-YY").collect()} == {1000.0}
