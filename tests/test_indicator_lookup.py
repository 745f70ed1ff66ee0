"""Tests for looking up indicator slots in an in-memory layout."""

from reelcast.operators.encoding import with_indicators
from reelcast.operators.frames import small_frame
from reelcast.sources.workspace import materialize
from tests.helpers import assert_rows_equal, get_query_plan


def test_maps_known_duplicate_and_unknown_names_to_slots_without_array_union(spark):
    layout_rows = [
        ("a", "x", "a=x", 0),
        ("a", "y", "a=y", 1),
        ("a", None, "a_etc", 2),
        ("b", "x", "b=x", 3),
    ]
    layout = small_frame(
        spark, layout_rows, "family string, name string, indicator string, slot int"
    )
    rows = [
        (1, ["y", "x"], ["x"]),
        (2, ["x", "x", None], []),
        (3, ["p", "y", "q"], ["x", "r"]),
        (4, [], []),
    ]
    films = materialize(
        small_frame(spark, rows, "id int, a array<string>, b array<string>")
    )
    actual = with_indicators(films, ["a", "b"], layout).select("id", "indicator_slots")
    assert "array_union" not in get_query_plan(actual)
    assert_rows_equal(actual, [(1, [0, 1, 3]), (2, [0]), (3, [1, 2, 3]), (4, [])])
