from shelfwise.llm.license_scan import align, scan_licenses
from shelfwise.llm.license_templates import TEMPLATES
from tests.llm.documents import SCHEMA, frame, odd_texts, sentence


def test_alignment_matches_a_plain_common_subsequence():
    template = sentence(1, 20).split()
    words = sentence(2, 15).split() + template[:8] + ["new"] + template[9:15] + template[16:] + sentence(3, 9).split()
    matched, first, last = align(template, words, 15)
    assert (matched, first, last) == (18, 15, 15 + 18)


def test_finds_every_template_also_when_edited(spark):
    texts, expected = [], []
    for name, notice in TEMPLATES.items():
        words = notice.split()
        if len(words) > 20:
            del words[10]
            words.insert(20, "really")
        changed = " \n".join(words).upper()
        texts.append(f"{sentence(10, 40)} {changed} {sentence(11, 3000)}")
        expected.append((name, changed))
    rows = scan_licenses(frame(spark, texts + odd_texts())).collect()
    assert [(r["doc_id"], r["license"]) for r in sorted(rows)] == [(i, name) for i, (name, _) in enumerate(expected)]
    for r in rows:
        assert r["coverage"] > 0.9
        assert texts[r["doc_id"]][r["start"] : r["end"]].strip(".") == expected[r["doc_id"]][1].strip(".")


def test_places_hold_after_marks_that_are_no_words(spark):
    name, notice = max(TEMPLATES.items(), key=lambda item: len(item[1]))
    text = f"{sentence(4, 200).replace(' ', ' \u2014 _ ')} {notice}"
    (found,) = scan_licenses(frame(spark, [text])).collect()
    assert (found["license"], found["coverage"]) == (name, 1.0)
    assert found["start"] == len(text) - len(notice)


def test_other_licences_do_not_get_the_name_of_a_similar_one(spark):
    texts = [
        "Released under the BSD License.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under the GNU General Public License, version 2.",
        TEMPLATES["GPL-3.0 notice"].replace("version 3", "version 2"),
        TEMPLATES["GPL-3.0 notice"].replace("GNU General", "GNU Affero General"),
    ]
    wrong = {"MIT line", "CC-BY-NC-4.0 line", "GPL-3.0 line", "GPL-3.0 notice"}
    assert not wrong & {r["license"] for r in scan_licenses(frame(spark, texts)).collect()}


def test_tells_common_licences_and_versions_apart(spark):
    expected = {
        "All rights reserved.": "All rights reserved",
        "Released under the BSD License.": "BSD line",
        "Licensed under CC BY 4.0.": "CC-BY-4.0 line",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0 line",
        "Licensed under the Apache 2.0 license.": "Apache-2.0 line",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 line",
        "This work is licensed under the GNU General Public License.": "GPL line",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1 identifier",
        TEMPLATES["GPL-3.0 notice"].replace("either version 3", "either version 2"): "GPL-2.0 notice",
        TEMPLATES["GPL-3.0 notice"].replace("GNU General", "GNU Affero General"): "AGPL-3.0 notice",
        TEMPLATES["MPL-2.0"].replace("\n", "\n# "): "MPL-2.0",
    }
    rows = scan_licenses(frame(spark, list(expected))).collect()
    assert [r["license"] for r in sorted(rows)] == list(expected.values())


def test_finds_notices_cut_off_at_the_end_or_parted_by_other_text(spark):
    texts, expected = [], []
    for name in ("MIT", "BSD", "GPL-3.0 notice", "Apache-2.0 notice"):
        words = TEMPLATES[name].split()
        cut = " ".join(words[: len(words) * 3 // 4])
        half = len(words) // 2
        parted = " ".join(words[:half] + sentence(5, 20).split() + words[half:])
        texts += [f"{sentence(6, 30)} {cut}", f"{parted} {sentence(7, 300)}", f"{parted}\n{parted}"]
        expected += [(name, cut), (name, parted), (name, parted), (name, parted)]
    rows = sorted(scan_licenses(frame(spark, texts)).collect(), key=lambda r: (r["doc_id"], r["start"]))
    found = [(r["license"], texts[r["doc_id"]][r["start"] : r["end"]].strip('.,"()')) for r in rows]
    assert found == [(name, notice.strip('.,"()')) for name, notice in expected]


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
