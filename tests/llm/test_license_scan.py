from ordermart.llm.license_scan import known_digests, scan_licenses
from ordermart.llm.license_texts import BSD_2_CLAUSE, BSD_3_CLAUSE, KNOWN_TEXTS, MIT, long_texts


def test_whole_texts_and_notices(spark, odd_docs):
    other = MIT.replace("sublicense", "sub­license").replace("\n", " ")
    docs = {
        1: MIT,
        2: "Copyright (c) 2020 A. Person\n\n" + MIT.upper().replace('"', "'").replace(",", " ,"),
        3: BSD_2_CLAUSE.replace("copyright holder", "copyright owner").replace("\n", "\r\n"),
        4: "Some story.\nReleased under the MIT Licence!\n© 2021 Someone\nreleased under the mit license",
        5: "A story about the MIT License.",
        6: other,
        7: "Released under the MIT License.",
        8: None,
        9: "",
    }
    table = spark.createDataFrame([(n, text, "x") for n, text in docs.items()], "doc_id long, text string, license_id string")
    known = known_digests(spark, KNOWN_TEXTS)
    got = {(r.doc_id, r.license_id, r.whole_text, r.n_lines) for r in scan_licenses(table, known).collect()}
    assert got == {(1, "MIT", True, 0), (2, "MIT", True, 0), (3, "BSD-2-Clause", True, 0), (4, "MIT", False, 2), (7, "MIT", True, 1)}
    assert scan_licenses(odd_docs, known).count() == 0


def test_files_of_common_licences_are_whole_texts(spark):
    university = BSD_3_CLAUSE.replace("the copyright holder nor", "the University nor").replace("COPYRIGHT HOLDERS", "REGENTS").replace("COPYRIGHT HOLDER", "REGENTS")
    texts = dict(long_texts()[::3])
    docs = [
        ("MIT", f"MIT License\n\nCopyright (c) 2020 A. Person\n\n{MIT}"),
        ("MIT", f"The MIT License (MIT)\n\n{MIT}"),
        ("BSD-3-Clause", f"BSD 3-Clause License\n\n{university.replace('1. ', '* ').replace('2. ', '* ').replace('3. ', '* ')}"),
        ("BSD-2-Clause", " ".join(BSD_2_CLAUSE.split())),
        ("Apache-2.0", texts["Apache-2.0"].partition("APPENDIX")[0]),
        ("GPL-2.0-only", texts["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
        *texts.items(),
    ]
    table = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(docs)], "doc_id long, text string")
    found = scan_licenses(table, known_digests(spark, KNOWN_TEXTS)).where("whole_text").collect()
    assert {r.doc_id: r.license_id for r in found} == {n: name for n, (name, _) in enumerate(docs)}
    assert {"Apache-2.0", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(texts)


def test_no_python_runs(spark, odd_docs, capsys):
    scan_licenses(odd_docs, known_digests(spark, KNOWN_TEXTS)).explain()
    assert "Python" not in capsys.readouterr().out.replace("PythonRDD", "")


def test_copyright_lines_may_be_comments(spark):
    text = next(text for name, text in KNOWN_TEXTS if name == "MIT")
    # Made-up owners.
    texts = [f"{mark} Copyright (c) 2020 Jane Doe\n{text}" for mark in ("#", "//", " *", "--")]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = scan_licenses(docs, known_digests(spark, KNOWN_TEXTS)).where("whole_text").collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == [(n, "MIT") for n in range(4)]
