"""Visible text of web pages, on pages made up for these tests."""

from __future__ import annotations

import random

import pytest

from promolens.llm.page_text import visible_text

STYLE = "<style>.x, #top > b {display: none} #y, p.z {color:red; VISIBILITY:hidden} /* .k{display:none} */</style>"
CASES = {
    "<pre>a\n<b>b</b></pre>x": "a\nb\n\nx",
    "<pre>\n  def f():\n\n    return 1\n</pre>after": "  def f():\n\n    return 1\n\nafter",
    "<table><tr><td>a<td><table><tr><td>1<td>2<tr><td>3<td>4</table><td>z<tr><td>bb<td>c<td>d</table>": "a   1  2  z\n    3  4\nbb  c     d",
    "<table><tr><td colspan=2>wide head<td>x<tr><td rowspan=2>r<td>1<td>2<tr><td>3<td>4</table>": "wide head  x\nr  1       2\n   3       4",
    "<table><tr><td colspan=0 rowspan=99999999999>a<td colspan=x>b<tr><td>c</table>": "a  b\n   c",
    "<textarea>\nlong\n text</textarea>": "long\n text",
    "<select><option>one<option selected>two<option>three</select>": "two",
    "<select><optgroup><option>one<option>two</select>": "one",
    "<select multiple><option>one<option>two</select>": "one\ntwo",
    "<svg><title>no</title><text>label</text><text>other</text><defs><text>gone</text></defs></svg>": "label\nother",
    STYLE + "<p class='a x'>gone</p><p id=y>gone<span style='visibility: visible'>seen</span></p><p class=k>kept</p><p class=z>gone</p>": "seen\n\nkept",
    STYLE + "<p class=x style='display:block'>shown</p>": "shown",
    "<td>stray</td><table><td>q</table>": "stray\n\nq",
    "<table><tr><td></td></tr></table>": "",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert visible_text(html) == CASES[html]


def test_every_visible_word_appears_once_and_in_order():
    pick = random.Random(4)
    words = iter(range(10**6))

    def grow(depth: int, shown: bool) -> tuple[str, list[str]]:
        html, seen = "", []
        for _ in range(pick.randint(1, 4)):
            if depth == 0 or pick.random() < 0.4:
                word = f"w{next(words)}"
                html += f" {word} "
                seen += [word] if shown else []
                continue
            tag = pick.choice(["div", "section", "b", "span", "blockquote", "pre", "h2", "a"])
            hide = pick.random() < 0.2
            inner, found = grow(depth - 1, shown and not hide)
            html += f"<{tag}{' style=display:none' * hide}>{inner}</{tag}>"
            seen += found
        return html, seen

    for _ in range(300):
        html, seen = grow(4, True)
        assert visible_text(html).split() == seen, html


def test_cells_of_a_column_start_at_the_same_place():
    pick = random.Random(5)
    for _ in range(100):
        rows = [["x" * pick.randint(1, 9) for _ in range(4)] for _ in range(5)]
        lines = visible_text("<table>" + "".join("<tr>" + "".join(f"<td>{c}" for c in row) for row in rows) + "</table>").split("\n")
        widths = [max(map(len, column)) for column in zip(*rows)]
        assert lines == ["  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in rows]
