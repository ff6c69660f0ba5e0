"""The streaming JSON splitter: an exact round trip for any chunking of any document."""

from __future__ import annotations

import json
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.sources import json_split
from pricelens.sources.json_split import ITEMS_KEY, split_document

leaves = st.none() | st.booleans() | st.integers(-10**12, 10**12) | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=8)
values = st.recursive(leaves, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=5), inner, max_size=3), max_leaves=12)
members = st.dictionaries(st.text(max_size=6).filter(lambda k: k != ITEMS_KEY), values, max_size=4)


def chunked(text: str, size: int) -> list[str]:
    return [text[i:i + size] for i in range(0, len(text), size)] or [""]


@settings(max_examples=150, deadline=None)
@given(members, st.lists(values, max_size=5), st.integers(1, 40), st.booleans(), st.sampled_from(["", " ", "\ufeff", "\ufeff \n"]))
def test_split_reassembles_the_document(root, items, size, items_first, lead):
    doc = dict(root)
    if items_first:
        doc = {ITEMS_KEY: items, **doc}
    else:
        doc[ITEMS_KEY] = items
    text = lead + json.dumps(doc, indent=1 if size % 2 else None)
    out = list(split_document(chunked(text, size)))
    got_items = [json.loads(t) for kind, _, t in out if kind == "item"]
    roots = [t for kind, _, t in out if kind == "root"]
    assert got_items == items
    assert [n for kind, n, _ in out if kind == "item"] == list(range(1, len(items) + 1))
    assert len(roots) == 1 and json.loads(roots[0]) == root


def test_cut_off_or_non_object_documents_give_an_unparsable_root():
    # Made-up truncated documents, as a failed download would leave them.
    for text in ['{"a": 1, "standard_charge_information": [{"d": 1}, {"d"', "[1, 2]", "", '{"a": 1',
                 '{"standard_charge_information": [{"d": 1}}', '{"a": 1} x', '{"a": 1}{', '{"a": 1,}', '{"standard_charge_information": [1],}',
                 '{"a": "tab\there", "standard_charge_information": []}', '{"standard_charge_information": [1] 2}', "{standard_charge_information}"]:
        out = list(split_document(chunked(text, 3)))
        assert out[-1][:2] == ("root", 0) and not parses(out[-1][2])


def parses(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_escapes_and_brackets_in_strings_do_not_cut():
    text = r'{"k]": "\\\"[{,", "standard_charge_information": [ "a\\", "],", [1, 2] , {"x": "}"} ], "z": [3, 4]}'
    for size in range(1, 30):
        out = list(split_document(chunked(text, size)))
        assert [json.loads(t) for kind, _, t in out if kind == "item"] == ["a\\", "],", [1, 2], {"x": "}"}]
        assert json.loads(out[-1][2]) == {"k]": "\\\"[{,", "z": [3, 4]}


def test_malformed_items_are_cut_out_but_do_not_parse():
    # Made-up malformed items.
    for items in ["1,,2", "1,", "{1}", "tru e"]:
        out = list(split_document(['{"standard_charge_information": [' + items + "]}"]))
        assert not all(parses(text) for _, _, text in out)


def test_an_endless_item_takes_little_memory_and_time(monkeypatch):
    monkeypatch.setattr(json_split, "LONGEST_PIECE", 5_000_000)
    block = '{"price": 12, "name": "' + "x" * 60 + '"}, '
    broken = ['{"standard_charge_information": [{"a": [' + block] + [block * 10_000] * 100
    tracemalloc.start()
    assert list(split_document(broken)) == [("root", 0, "")]
    assert tracemalloc.get_traced_memory()[1] < 20_000_000
    tracemalloc.stop()
    closed = ['{"standard_charge_information": [[' + block] + [block * 10_000] * 10 + ["1], 2]}"]
    assert list(split_document(closed)) == [("item", 1, None), ("item", 2, "2"), ("root", 0, "{}")]
