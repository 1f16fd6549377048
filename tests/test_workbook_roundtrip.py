"""Exact round trip: random cell grids written to workbooks decode back to the same texts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from xlsx import workbook

from casepanel.sources.workbooks import NULL_WORDS, decode_workbook, number_text

TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs", "Cc"]), min_size=0, max_size=8)
CELL = st.one_of(
    st.none(),
    TEXT,
    TEXT.map(lambda t: ("inline", t)),
    st.integers(-10**6, 10**6),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e9, max_value=1e9),
    st.sampled_from(["NA", "N/A", "null", "NaN", "#N/A"]),
    st.just(("error", "#DIV/0!")),
)


def expected(spec):
    if spec is None or (isinstance(spec, tuple) and spec[0] == "error"):
        return None
    if isinstance(spec, tuple):
        spec = spec[1]
    if isinstance(spec, str):
        return None if spec in NULL_WORDS else spec
    return number_text(repr(float(spec)))


@settings(max_examples=60, deadline=None)
@given(
    width=st.integers(4, 12),
    grid=st.lists(st.lists(CELL, min_size=12, max_size=12), min_size=0, max_size=6),
)
def test_decode_round_trip(width, grid):
    rows = {1: {i: f"h{i}" for i in range(width)}}
    for r, cells in enumerate(grid, start=2):
        rows[r] = {c: v for c, v in enumerate(cells) if v is not None}
    got = list(decode_workbook(workbook(rows)))
    want = []
    for r, cells in enumerate(grid, start=2):
        if not rows[r]:
            continue
        want.append((r, width, [expected(v) if c < width else None for c, v in enumerate(cells)]))
    assert got == want
