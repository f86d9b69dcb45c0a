"""Raw landed text files read into the applicant_lines shape."""

import os

from riskloom.operators import intake
from riskloom.sources import tables as T


def test_line_numbers_are_exact_across_splits_and_files(spark, scratch):
    # Made-up landed files; the long file is cut into many input splits below.
    good = "A11 6 A34 A43 1169 A65 A75 4 A93 A101 4 A121 67 A143 A152 2 A173 1 A192 A201 {t}"
    files = {"apps_20240101_a.txt": [good.format(t=1 + i % 2) for i in range(3000)],
             "apps_20240102_b.txt": ["header", good.format(t=2), "", good.format(t=9)]}
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = T.read_landed_text(spark, scratch)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {}
    for r in rows:
        got.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
    for name, lines in files.items():
        assert got[name] == {i + 1: line for i, line in enumerate(lines)}
    reasons = {r.line_no: r.reason for r in intake.quarantine_bad_lines(df).collect()
               if r.file_name.endswith("b.txt")}
    assert reasons == {1: "field_count", 3: "field_count"}
