"""Loading CSV files from storage paths."""

import os
import tempfile

import pytest

from leadflow.sources.export import export_csv, read_export

# A made-up landing file: quoted commas, doubled quotes, spaces, accents, tokens, a leading-zero id.
CSV_TEXT = (
    'id,campaign_last_touch,country,converted_to_mql\n'
    '007,"Webinar ""Growth"", 25", BR ,1.0\n'
    'L2,Ação São João,NA,\n'
    'L3,,null,0\n'
)


@pytest.fixture()
def landing_dir():
    folder = tempfile.mkdtemp(prefix="leadflow-files-", dir="/tmp")
    with open(os.path.join(folder, "leads.csv"), "w", encoding="utf-8") as f:
        f.write(CSV_TEXT)
    return folder


def test_export_round_trip_keeps_text(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="leadflow-export-", dir="/tmp"), "out")
    df = spark.createDataFrame(
        [("a;b", ' "q" ', 1.5e7, None), ("Ação", "", None, 3)], "s string, t string, d double, n bigint")
    export_csv(df, folder, sep=";", newest_first_by="n")
    back = read_export(spark, folder, "s string, t string, d double, n bigint", sep=";")
    assert [tuple(r) for r in back.collect()] == [("Ação", "", None, 3), ("a;b", ' "q" ', 1.5e7, None)]
