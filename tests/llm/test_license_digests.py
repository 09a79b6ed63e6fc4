from tickwright.llm.license_digests import known_licenses, license_scan


def test_texts_and_notices(spark, documents):
    mit = known_licenses(spark).where("license = 'MIT'").first().text
    # Texts made up for this test.
    texts = {1: "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("SUBLICENSE", "SUB-LICENSE"), 2: mit + " and more", 3: "Some text.\nreleased under the MIT licence\n© someone",
             4: "Released under the MIT License, or not.", 5: None, 6: "", 7: "a\nLicensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3.",
             8: "Released under the MIT License."}
    found = license_scan(documents([*texts.items(), (8, texts[8]), (None, None)])).collect()
    assert len(found) == 10
    assert {r.doc_id: (r.license, r.notices, r.licensed) for r in found if r.doc_id} == {
        1: ("MIT", [], True), 2: (None, [], False), 3: (None, ["MIT"], True), 4: (None, [], False), 5: (None, [], False), 6: (None, [], False),
        7: (None, ["CC-BY-NC-4.0", "GPL-3.0"], True), 8: ("MIT", ["MIT"], True)}
    assert license_scan(documents([])).collect() == []


def test_common_licenses_and_every_lead(spark, documents):
    texts = {r.license: r.text for r in known_licenses(spark).collect() if len(r.text) > 1000}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause"} <= texts.keys()
    lines = {"This work is licensed under the MIT License": "MIT", "Released under CC BY 4.0": "CC-BY-4.0", "Distributed under the GNU GPL v3.": "GPL-3.0"}
    found = {r.doc_id: r for r in license_scan(documents(enumerate([*texts.values(), *lines]))).collect()}
    assert [found[i].license for i in range(len(texts))] == list(texts)
    assert [found[len(texts) + i].notices for i in range(len(lines))] == [[x] for x in lines.values()]
