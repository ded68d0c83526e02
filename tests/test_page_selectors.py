"""Selectors learned from stored values on made-up pages of a changed layout."""

from made_up_site import SITE, save
from quillspark.operators.extract import elements_with_text
from quillspark.operators.html_dom import parse_html
from quillspark.plans.page_selectors import learn_page_selectors


def test_texts_and_paths_of_elements():
    page = '<div class="b a b">x<p>y<img src="1">z</p><script>no</script><!-- c --></div><p class=" ">é&amp;</p>'
    root = parse_html(page)
    found = elements_with_text(root)
    assert [(path, text) for _, path, text in found] == [
        ("div.a.b", "xyz"), ("div.a.b p", "yz"), ("div.a.b p img", ""), ("div.a.b script", ""), ("p", "é&")]
    deep = elements_with_text(parse_html("<i>" * 5000 + "end"))
    assert len(deep) == 5000 and {text for _, _, text in deep} == {"end"}


def test_paths_that_show_stored_values(spark, tmp_path):
    author = lambda n, fans, firm: f'<b class="fans">{fans}</b><img class="face" src="/{n}.png"><p>Firm: <em>{firm}</em></p>'
    captures = [
        (1, "/author/a", "<b class='fans'>0</b>", 1), (2, "/author/a", author("a", "10", "Café  One"), 2), (3, "/author/b", author("b", "7", "Two"), 1),
        (4, "/author/c", None, 1), (5, "/article/1", '<div class="text new">A: story<br> told</div>', 1), (6, "/article/2", '<div class="text new">other</div>', 1),
        (7, "/author/unknown", author("b", "7", "Two"), 1)]
    authors = [(SITE + "/author/a", "A", "10", "/a.png", "1", None, "", "Caf One"), (SITE + "/author/a", "A", "11", "/a.png", "2", None, None, "Caf One"),
               (SITE + "/author/b", "B", "8", "/b.png", "3", None, "", "Two"), (SITE + "/author/c", "C", "1", "/c.png", "4", None, "", "Three")]
    articles = [("1", SITE + "/article/1", "", "", "", "A: story told", None)]
    historic = [("2", SITE + "/article/2", "", "", "", "gone", None)]
    found = learn_page_selectors(spark, save(spark, tmp_path, captures, authors=authors, articles=articles, historic=historic))
    assert {tuple(r) for r in found.collect()} == {
        ("followers", "b.fans", 1, 2), ("picture", "img.face", 2, 2), ("firm_name", "p", 2, 2), ("firm_name", "p em", 2, 2), ("text", "div.new.text", 1, 2)}
