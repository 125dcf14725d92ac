import csv
import gzip
import io
import random

import pytest

from orderloom.ingest.quarantine import quarantine_records
from orderloom.sources.schemas import SOURCE_TABLES
from orderloom.sources.tables import read_table
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import assert_rows, settings

REVIEWS = SOURCE_TABLES["order_reviews"]
PAYMENTS = SOURCE_TABLES["order_payments"]
# Synthetic review texts covering CSV parsing edge cases.
TEXTS = (
    *EDGE_CASE_TEXTS,
    "\n",
    "\r",
    "\n\nblank lines\n\n",
    '"\n"',
    'a last quote"',
    "a,b\nid,text",
    "long " * 9000,
)


@pytest.fixture(params=["128m", "12k"], ids=["whole", "split"])
def split_size(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def write_file(path, header, records, line_terminator="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows([header, *records])
    return str(path)


def parse_with_python_csv(content):
    """Parse with csv.reader and yield each data record's start line, first two fields and whether it has exactly two."""
    reader = csv.reader(io.StringIO(content, newline=""))
    start_line = 1
    for fields in reader:
        if fields and start_line > 1:
            yield start_line, *[field or None for field in (*fields, None)[:2]], len(
                fields
            ) == 2
        start_line = reader.line_num + 1


# Synthetic, intentionally malformed CSV files.
MALFORMED_CSV_CASES = {
    "quotes_at_ends": 'id,text\n1,disk 5"\n2,plain\n3,record 7"\n4,last\n',
    "quotes_inside": 'id,text\n1,a 5" disk\n2,plain\n3,a 7" record\n4,"closed" early "x\n',
    "line_of_spaces": "id,text\n1,a\n   \n\n2,b",
    "one_crlf_record": 'id,text\n1,"x\ny"\n2,b\r\n3,c\n',
    "crlf_header": 'id,text\r\n1,"x\r\ny"\n2,b\n3,c\n',
    "header_again": "id,text\n1,a\nid,text\n",
    "random": "id,text\n"
    + "".join(random.Random(7).choices([*'"",\n', "\r\n", *"é "], k=600))
    + 'x",x"\n',
}


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic records; all but the first are intentionally invalid.
    records = [
        'o,1,disk 5",4.0,\r',
        "o,2",
        "o,3,card,1,2,x",
        "o,4,card,five,much",
        "o,5,card,40000,1",
    ]
    (tmp_path / "t.csv").write_text(
        "\n".join([",".join(PAYMENTS.columns), *records]), newline=""
    )
    result_df = quarantine_records(
        spark, str(tmp_path / "t.csv"), PAYMENTS, str(tmp_path)
    )
    reasons = [
        ("too_few_fields", None),
        ("too_many_fields", None),
        *[("bad_value", "payment_installments")] * 2,
    ]
    valid_row = ("o", 1, 'disk 5"', 4, None)
    assert_rows(
        result_df,
        [
            (*valid_row, "ok", None),
            *(
                ("o", n, None, None, None, *reason)
                for n, reason in enumerate(reasons, 2)
            ),
        ],
    )
    assert_rows(read_table(spark, str(tmp_path), "raw_order_payments"), [valid_row])
    quarantined_df = read_table(spark, str(tmp_path), "quarantined_order_payments")
    assert_rows(
        quarantined_df,
        [("o", n, *reason, records[n - 1]) for n, reason in enumerate(reasons, 2)],
    )
