"""Short parts of long pages are content too."""

from ordermart.llm import html_text


def test_short_parts_of_a_long_page_without_article_stay():
    paragraphs = [f"{i}: " + "some words, and more. " * 14 for i in range(20)]
    parts = ["One", "Two", "Three", "Cell", "A quotation"]
    page = (
        "<body><div class='menu'><p>Home, news.</p></div><div>" + "".join(f"<p>{p}</p>" for p in paragraphs)
        + "<ul><li>One</li><li>Two</li><li>Three</li></ul><table><tr><td>Cell</td></tr></table>"
        + "<blockquote><p>A quotation</p></blockquote><div class='share'><p>Share this.</p></div></div></body>"
    )
    assert html_text.main_text(page).split("\n") == [p.strip() for p in paragraphs] + parts
