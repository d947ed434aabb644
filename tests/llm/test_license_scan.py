import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.llm.license_scan import (BSD_2_TEXT, BSD_3_CLAUSE, BSD_DISCLAIMER, ISC_TEXT, MIT_TEXT, canonical_lines,
                                      known_licenses, scan_licenses)

SYSTEM_TEXTS = Path("/usr/share/common-licenses")


def test_whole_texts_and_lines(spark, docs):
    # Made-up documents around well-known licence texts.
    texts = ["Copyright (c) 2020 Somebody\n" + MIT_TEXT.upper().replace(",", ""), MIT_TEXT + " extra",
             "THE ISC LICENCE\n(c) 2021 X\n" + ISC_TEXT.replace("\n", " \r\n"),
             "A story.\nReleased under the MIT Licence.\nLicensed under the Apache License v2.0",
             "This work is licensed under the GNU General Public License, version 3.\nbye",
             "We talk of the MIT license here.", None, "", "!!!", "Copyright 2020 A"]
    frame = docs(list(enumerate(texts)) + [(3, texts[3])]).withColumnRenamed("lang", "license")
    rows = scan_licenses(frame, known_licenses(spark)).collect()
    assert len(rows) == len(texts) + 1
    got = {r.doc_id: (r.text_license, r.line_licenses) for r in rows}
    assert got[0][0] == "MIT" and got[1][0] is None and got[2][0] == "ISC"
    assert got[3] == (None, ["Apache-2.0", "MIT"]) and got[4] == (None, ["GPL-3.0-only"])
    assert got[5] == got[6] == got[7] == got[8] == got[9] == (None, [])
    assert all((r.digest is None) == (r.doc_id >= 6) for r in rows)
    assert scan_licenses(docs([]), known_licenses(spark)).count() == 0


def test_line_breaks_do_not_matter(spark, docs):
    # A line that starts with "copyright" would be left out as a copyright line.
    narrow = re.sub(r"\s+(?!copyright)", "\n", MIT_TEXT, flags=re.IGNORECASE)
    row = scan_licenses(docs([(1, narrow)]), known_licenses(spark)).first()
    assert row.text_license == "MIT"


def test_bsd_texts_with_and_without_third_clause(spark, docs):
    two, three = BSD_2_TEXT + BSD_DISCLAIMER, BSD_2_TEXT + BSD_3_CLAUSE + BSD_DISCLAIMER
    texts = [two, "Copyright 1999, Somebody\n" + three.lower(), "BSD 3-Clause License\n\n" + three,
             BSD_2_TEXT, three.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR")]
    got = {r.doc_id: r.text_license for r in scan_licenses(docs(list(enumerate(texts))), known_licenses(spark)).collect()}
    assert got == {0: "BSD-2-Clause", 1: "BSD-3-Clause", 2: "BSD-3-Clause", 3: None, 4: "BSD-3-Clause"}


@pytest.mark.skipif(not SYSTEM_TEXTS.is_dir(), reason="this system has no folder of licence texts")
def test_long_texts_as_published(spark, docs):
    files = {"Apache-2.0": "Apache-2.0", "MPL-2.0": "MPL-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only",
             "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "CC0-1.0": "CC0-1.0"}
    names = [name for name in files if (SYSTEM_TEXTS / name).is_file()]
    rows = [(i, (SYSTEM_TEXTS / name).read_text()) for i, name in enumerate(names)]
    end = "END OF TERMS AND CONDITIONS"
    rows += [(100 + i, text.partition(end)[0] + end) for i, text in rows if end in text]
    got = {r.doc_id: r.text_license for r in scan_licenses(docs(rows), known_licenses(spark)).collect()}
    assert got == {i: files[names[i % 100]] for i, _ in rows}


def test_same_as_looking_up_every_text_one_by_one(spark, docs):
    # Made-up notices, some of them broken.
    lines = ["MIT License", "released under the ISC licence!", "GPL-3.0 or so", "Licensed under Apache-2.0", "", "(c) me"]
    rows = [(i, "\n".join(lines[(i * k + k) % 6] for k in range(i % 5))) for i in range(40)]
    known = {r.known_digest: r.license for r in known_licenses(spark).orderBy(F.desc("license")).collect()}
    look_up = lambda form: known.get(hashlib.sha256(form.encode()).hexdigest()) if form else None
    forms = {r.doc_id: r.lines for r in docs(rows).select("doc_id", canonical_lines(F.col("text")).alias("lines")).collect()}
    for r in scan_licenses(docs(rows), known_licenses(spark)).collect():
        assert r.text_license == look_up(" ".join(forms[r.doc_id]))
        assert r.line_licenses == sorted({look_up(line) for line in forms[r.doc_id]} - {None})
