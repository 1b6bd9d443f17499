"""Archives of exports: files read in small blocks give the rows that were written."""

import glob

from paceline.operators import differences
from paceline.sources import archive
from tests.rows import raw_frame, raw_row

# Made-up texts with every character that matters to a CSV reader.
TEXTS = ["plain", 'a "quoted", text', "two\nlines", "CR\r\nLF\r\n", '"', '""\n"', "\n\n\n", " spaced ", "naïve 😅, \"x\"\n" * 30, None, "", "tab\tand ; semicolon", "\r", "end\n"]


def _rows():
    return [raw_row(10 * n + i, "Jan 10, 2024, 7:00:00 AM", "Run", 5.1 + i / 3, 1e-7 * i, athlete_id=athlete, commute=i % 2 == 0, calories=1e15 / 7,
                    activity_description=text, long_run=TEXTS[i - 1])
            for n, athlete in enumerate([1, 2, 2, 2, 30_000_000_000]) for i, text in enumerate(TEXTS)]


def test_blocks_of_any_size_give_the_same_rows(spark, work):
    rows = _rows()
    raw = raw_frame(spark, rows + rows[:5])
    archive.write_archive(raw, f"{work}/files")
    files = glob.glob(f"{work}/files/athlete_id=*/*.txt")
    assert len(files) == 3
    wanted = raw.replace("", None, ["activity_description", "long_run"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ["97b", "1000b", "128m"]:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = archive.restore(spark, f"{work}/files")
            assert differences.row_differences(found, wanted).count() == 0, size
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_empty_archive(spark, work):
    archive.write_archive(raw_frame(spark, []), f"{work}/files")
    assert archive.restore(spark, f"{work}/files").count() == 0


def test_text_goes_through_python_once_as_lines_and_once_as_records(spark, work, monkeypatch):
    raw = raw_frame(spark, _rows())
    archive.write_archive(raw, f"{work}/files")
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(f"{work}/files").count()
    seen, plain = spark.sparkContext.accumulator(0), type(raw).mapInPandas

    def counting(self, function, schema):
        def counted(frames):
            def each():
                for rows in frames:
                    seen.add(len(rows))
                    yield rows
            return function(each())
        return plain(self, counted, schema)

    monkeypatch.setattr(type(raw), "mapInPandas", counting)
    archive.restore(spark, f"{work}/files").write.format("noop").mode("overwrite").save()
    assert seen.value == lines + len(_rows())


def test_a_file_that_names_no_athlete(spark, tmp_path):
    for folder, text in [("athlete_id=7", 'Activity ID,Activity Name\n1,a\n2,"b\nc"\n'), ("other", "Activity ID,Activity Name\r\n3,x\r\n")]:
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "made_up.csv").write_bytes(text.encode())
    found = archive.restore(spark, str(tmp_path)).select("activity_id", "activity_name", "athlete_id")
    assert sorted(map(tuple, found.collect())) == [(1, "a", 7), (2, "b\nc", 7), (3, "x", None)]
