"""Main texts of web pages. All pages are made up for the tests."""

import itertools

from ledgerhouse.llm import wrappers

SCHEMA = "page_id long, url string, html string, layout int"


def extracted(spark, pages):
    return {r.page_id: r.text for r in wrappers.main_texts(spark.createDataFrame(pages, SCHEMA)).collect()}


def test_a_marked_article_is_the_text(spark):
    html = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><p>no</p>";</script></head><body class="has-sidebar">
      <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="ad">Buy</div>
      <article class="post category-ads"><header><h1>A &amp; B&ampC</h1></header><p>One <b>two<br>three <span class="share">Tell</span>four
      <p>same<p>same</p><!-- <p>gone</p> --><ul><li>x<li>y</ul><table><tr><td>1<td>2<tr><td>3</table>
      <aside>side</aside><form><p>Mail</p></form><div class="post-comments"><article class="comment"><p>first!</p></article></div>tail</article>
      <footer>&copy; us</footer></body></html>"""
    copies = [(i, "https://a.example/x", html, 1) for i in range(6)]
    text = "A & B&C\nOne two three four\nsame\nsame\nx\ny\n1 2\n3\ntail"
    assert set(extracted(spark, copies).values()) == {text}


def test_unmarked_pages_of_a_host_show_their_template(spark):
    def page(i, extra=""):
        links = "".join(f"<li><a href=/{i}{k}>entry {i} {k}</a></li>" for k in range(4))
        return (f"<body><div>The daily paper</div><div><ul>{links}</ul></div>{extra}<div><h1>Title {i}</h1><p>Text of page {i}.</p>"
                f"<p>Common words.</p><p>More on {i}.</p></div><div>All rights reserved</div>")

    pages = [(i, f"https://User@B.example:80/{i}", page(i, "<div><table><tr><td>late</table></div>" if i % 3 == 0 else ""), 1) for i in range(9)]
    alone = (20, "https://c.example/", page(20), 1)
    found = extracted(spark, [*pages, alone])
    for i in (1, 2, 4, 5):
        assert found[i] == f"Title {i}\nText of page {i}.\nMore on {i}."
    assert found[0] == "late\nTitle 0\nText of page 0.\nMore on 0."
    assert "All rights reserved" in found[20] and "Common words." in found[20]


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    pages = [(1, None, None, 1), (2, "", "", 1), (3, "no address", "plain & simple", 1), (4, None, "<p>a<p>b", 1), (5, "https://d.example", deep, 1),
             (6, None, "<script>never closed <p>x", 1), (7, None, '<p title="never closed>x</p><p>y</p>', 1), (8, None, "word " * 200_000, 1),
             (None, None, "<main>m</main>n", 1)]
    found = extracted(spark, pages)
    assert [found[i] for i in (1, 2, 3, 4, 5, 6, None)] == ["", "", "plain & simple", "a\nb", "deep", "", "m"]
    assert found[7].endswith("y") and len(found[8]) == 999_999
    assert wrappers.main_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_alignment_pairs_the_most_nodes():
    def layout(nodes):
        return ";".join(f"{above}o{label}" for above, label in nodes)

    def most(a, b):
        """The most pairs, by trying every choice of children."""
        (names, kids), (others, below) = wrappers.tree(a), wrappers.tree(b)

        def best(i, j):
            if names[i] != others[j]:
                return 0
            x, y = kids[i], below[j]
            return 1 + max(sum(best(p, q) for p, q in zip(left, right)) for k in range(min(len(x), len(y)) + 1)
                           for left in itertools.combinations(x, k) for right in itertools.combinations(y, k))
        return best(0, 0)

    import random
    draw = random.Random(4)
    for _ in range(200):
        a, b = (layout([(-1, "r"), *((draw.randrange(i), draw.choice("pq")) for i in range(1, draw.randint(2, 9)))]) for _ in "ab")
        found = wrappers.align(a, b)
        assert len(found) == most(a, b) == len(set(found.values()))
