"""Test spelling variant detection against a pure-Python reference implementation."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from footfall.quality.dimensions import DIMENSIONS, spelling_variants
from footfall.sources import dataset
from tests.builders import event, make_df, collect_records


def normalize_text(text):
    decomposed = unicodedata.normalize("NFD", text.strip(" ").lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def variants(rows, attribute):
    counts = Counter(row[attribute] for row in rows if row[attribute] is not None)
    spelling_groups = defaultdict(list)
    for spelling in sorted(counts, key=lambda text: (-counts[text], text)):
        spelling_groups[normalize_text(spelling)].append(spelling)
    for canonical, *alternatives in spelling_groups.values():
        yield from (
            (attribute, variant, counts[variant], canonical, counts[canonical])
            for variant in alternatives
        )


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_variants_match_python_reference(spark, request, data):
    events = dataset.events(spark, request.getfixturevalue(data))
    rows = collect_records(events)
    expected = [
        variant for attribute in DIMENSIONS for variant in variants(rows, attribute)
    ]
    assert expected and sorted(spelling_variants(events).collect()) == sorted(expected)


def test_variants_require_same_attribute_and_inner_whitespace(spark):
    composed, decomposed = (
        unicodedata.normalize(form, "León") for form in ("NFC", "NFD")
    )
    cities = [composed, composed, decomposed, " LEON", "Le on", None]
    events = [*[event(geo_city=city) for city in cities], event(geo_country="leon")]
    assert sorted(spelling_variants(make_df(spark, events)).collect()) == [
        ("geo_city", " LEON", 1, composed, 2),
        ("geo_city", decomposed, 1, composed, 2),
    ]
