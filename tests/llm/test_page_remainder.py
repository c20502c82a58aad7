"""Elements that are not read take nothing else of the page with them."""

import pytest

from cardlife.llm.markup import read_blocks


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ('<article><p>One <svg class="i"/>two<p>Three</article>', ["One two", "Three"]),
        ("<title-bar>One</title-bar><p>Two<select-box>Three</select-box><p>Four", ["One", "Two", "Three", "Four"]),
        ("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then<p>Next", ["If x=2 then", "Next"]),
        ("<p>One<select><option>no</select> two<object>three<p>Four", ["One twothree", "Four"]),
        ("<p>One<svg><text>no</text></svg><SCRIPT>no</SCRIPT ><p>Two<style>no", ["One", "Two"]),
    ],
)
def test_all_other_text_is_read(page, texts):
    assert [b.text for b in read_blocks(page)] == texts


def test_quotes_in_odd_places():
    shown = lambda page: [b.text for b in read_blocks(page)]
    assert shown("<p>One<p title=it's>Two three<p>Four don't<p>Five") == ["One", "Two three", "Four don't", "Five"]
    assert shown('<p class="a"">One</p><p title="a > b">Two</p><p title = \'">"\'>Three</p>') == ["One", "Two", "Three"]
