import os
import tempfile

from tabwright.sources.csv_files import read_csv


def test_read_utf8_bom_pipe_and_cp1256_semicolon(spark):
    d = tempfile.mkdtemp(prefix="tabwright-csv-")
    # made-up files: one UTF-8 with a byte-order mark and '|', one Windows-1256 with ';'
    with open(os.path.join(d, "a.csv"), "wb") as f:
        f.write("\ufeffid|Name| name |amount\n1|a|x|1.5\n2|\"b|c\"|NA|2\n".encode("utf-8"))
    df = read_csv(spark, os.path.join(d, "a.csv"))
    assert df.columns == ["id", "Name", "name_2", "amount"]
    assert dict(df.dtypes) == {"id": "bigint", "Name": "string", "name_2": "string", "amount": "double"}
    rows = df.orderBy("id").collect()
    assert rows[1]["Name"] == "b|c" and rows[1]["name_2"] is None
    with open(os.path.join(d, "b.csv"), "wb") as f:
        f.write("الاسم;العمر\nعلي;30\nمنى;n/a\n".encode("cp1256"))
    df = read_csv(spark, os.path.join(d, "b.csv"))
    assert df.columns == ["الاسم", "العمر"]
    assert sorted(r["العمر"] for r in df.collect() if r["العمر"] is not None) == [30]


def test_charset_follows_from_all_lines(spark):
    d = tempfile.mkdtemp(prefix="tabwright-csv-")
    # made-up file whose only Arabic name comes late
    with open(os.path.join(d, "late.csv"), "wb") as f:
        f.write(b"name,n\n" + b"x,1\n" * 3000 + "علي,2\n".encode("cp1256"))
    assert read_csv(spark, os.path.join(d, "late.csv")).filter("n = 2").first()["name"] == "علي"
