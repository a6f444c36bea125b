"""Landing zipped exports built in the test: member choice, bad archives, skips."""

import io
import zipfile
from pathlib import Path
from tarmac.presets import EXPORT_HEADER
from tarmac.sources.archives import archive_contents, outcomes

ROW = ('2015,1,1,2,5,"2015-01-02","XD","N917VR",6149,"QDY","City, OV","KXT","Town, OV",'
       '0905,0904,-1.00,1045,1043,-2.00,0.00,0.00,0.00,100.00,650.00,3,')


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text)
    return buf.getvalue()


def _archives(spark):
    body = EXPORT_HEADER + "\n" + ROW + "\r\n\n" + ROW + "\n"
    rows = [
        ("two.zip", _zip([("readme.html", "x"), ("a_On_Time_1.csv", body), ("b_On_Time_2.csv", EXPORT_HEADER)])),
        ("none.zip", _zip([("readme.html", "x"), ("On_Time.txt", "x")])),
        ("broken.zip", _zip([("On_Time_x.csv", body)])[:40]),
        ("done.zip", _zip([("On_Time_x.csv", body)])),
    ]
    return spark.createDataFrame([(n, None, len(c), c) for n, c in rows],
                                 "archive_name string, landed_at timestamp, size_bytes long, content binary")


def test_inspect_outcomes(spark):
    got = {r.archive_name: (r.status, r.member_name, r.data_lines)
           for r in outcomes(archive_contents(_archives(spark))).collect()}
    assert got == {"two.zip": ("landed", "a_On_Time_1.csv", 2), "none.zip": ("no_member", None, None),
                   "broken.zip": ("corrupt", None, None), "done.zip": ("landed", "On_Time_x.csv", 2)}
