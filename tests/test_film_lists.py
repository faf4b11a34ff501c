"""Lists of dicts in Python notation become rows."""

from hypothesis import given, settings, strategies as st

from cinecrate.plans.film_lists import entries, film_entries
from cinecrate.plans.metadata import METADATA_COLUMNS

TEXT = st.none() | st.text(st.characters(exclude_categories=["Cs"]), max_size=12)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), max_size=4))
def test_written_entries_are_read_back(pairs):
    written = [{"name": name, "iso_3166_1": code} for code, name in pairs]
    assert entries(repr(written), single=False) == pairs
    assert all(entries(repr(one), single=True) == [pair] for one, pair in zip(written, pairs))


def test_rows_of_odd_texts(spark):
    """Made-up films: quotes and brackets inside names, None, repeated entries, and texts cut off or of another kind."""
    films = [
        {"id": "1", "genres": "[{'id': 5, 'name': \"It's {a}, [b]\"}, {'name': 'x\\'y', 'id': 6}, {'id': 6, 'name': \"x'y\"}]"},
        {"id": "01", "belongs_to_collection": "{'id': 7, 'name': None, 'poster_path': '/p.jpg'}"},
        {"id": "2", "genres": "[{'id': 5, 'name': 'cut", "spoken_languages": "{'iso_639_1': 'en', 'name': 'English'}"},
        {"id": "3", "genres": "[]", "production_countries": "[{'name': '\\ud83d\\ude00 \\d'}]", "production_companies": "[1]"},
        {"id": "4", "adult": "True", "genres": "[{'id': 1, 'name': 'a'}]"},
        {"id": "x5", "genres": "[{'id': 1, 'name': 'a'}]"},
        {"id": "9" * 25, "genres": "[{'id': 1, 'name': 'a'}]"},
        {"id": None, "genres": "[{'id': 1, 'name': 'a'}]"},
    ]
    table = spark.createDataFrame([tuple({"adult": "False", **f}.get(c) for c in METADATA_COLUMNS) for f in films],
                                  ", ".join(f"{c} string" for c in METADATA_COLUMNS))
    assert sorted(map(tuple, film_entries(table).collect()), key=str) == sorted([
        (1, "genres", "5", "It's {a}, [b]"), (1, "genres", "6", "x'y"), (1, "belongs_to_collection", "7", None),
        (3, "production_countries", None, "\U0001F600 \\d")], key=str)
    assert film_entries(table.limit(0)).count() == 0
