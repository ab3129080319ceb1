"""Licence notices of versions and families that differ in few words."""

import pytest

from adscope.llm import licences

INDEX = licences.TemplateIndex(licences.TEMPLATES)
CASES = [(name, text) for name, texts in licences.TEMPLATES.items() for text in texts]


@pytest.mark.parametrize("name, text", CASES)
def test_every_notice_is_found_as_its_own_licence(name, text):
    found = licences.licence_spans(f"Some words before. {text} And some after it.", INDEX, licences.MIN_COVERAGE)
    assert [(f[0], f[1]) for f in found] == [(name, 1.0)]


@pytest.mark.parametrize("text, names", [
    ("Released under an MIT License", ["MIT"]),
    ("Licensed under the Apache License, Version 1.1.", []),
    ("This work is licensed under the GNU General Public License, version 1.", []),
    ("under the license of the version", []),
    ("", []),
])
def test_short_and_other_notices(text, names):
    assert [f[0] for f in licences.licence_spans(text, INDEX, licences.MIN_COVERAGE)] == names


def test_empty_table(spark):
    assert licences.find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
