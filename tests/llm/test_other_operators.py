"""Nearest neighbours, page texts and chat formatting on small made-up rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tablepulse.llm.chat_format import perspectives
from tablepulse.llm.neighbours import half_width, nearest_neighbours
from tablepulse.llm.page_text import fold, infer_wrappers, main_text


def test_neighbours_equal_brute_force_on_a_small_table(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 16))
    vectors[50:80] = vectors[50]  # repeated vectors tie
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(901, None, 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, [None] * 16, 0), (None, [1.0] * 16, 0), (905, [1.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = defaultdict(list)
    for row in nearest_neighbours(frame, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append((row["vec_id"], round(row["score"], 9)))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert set(found) == set(range(0, 300, 10))
    for query, near in found.items():
        scores = (unit @ unit[query]).round(9)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert near == [(i, scores[i]) for i in order]


def test_neighbours_are_found_among_vectors_that_crowd_together(spark):
    rng = np.random.default_rng(4)
    groups = rng.normal(size=(4, 24))[rng.integers(0, 4, 4000)] + 0.003 * rng.normal(size=(4000, 24))
    cone = 30 * rng.normal(size=24) + rng.normal(size=(4000, 24))
    for vectors in (groups, cone):
        frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()}
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        true = set()
        for query in range(0, 4000, 50):
            nearest = [int(i) for i in np.argsort(-(unit @ unit[query]))[:6] if i != query]
            true |= {(query, i) for i in nearest[:5]}
        assert len(found & true) >= 0.95 * len(true)


def test_windows_cover_the_same_share_of_larger_tables():
    shares = [half_width(count) / count for count in (1_000, 50_000, 500_000, 50_000_000)]
    assert min(shares) >= 0.0075


def test_no_vectors_give_no_neighbours(spark):
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def page(body: str) -> str:
    return f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li>Menu</li><li>More</li></ul></nav>{body}<footer>&copy; us</footer></body></html>"


def test_main_text_of_article_and_plain_templates(spark):
    rows = [
        (1, "http://a.example/1", page("<article><h1>One &amp; all</h1><p>two <b>bo</b>ld\n three<p>four<br>five<div class='comments'>me too</div></article>")),
        (2, "http://a.example/2", page("<article><h1>Other</h1></article><aside>see also</aside>")),
        (3, "http://b.example/1", page("<div class=ad>buy now</div><div class=page><p>A longer text stands here.</p></div><form>search</form>")),
        (4, "http://b.example/2", page("<div class=page><script>var x='<p>no</p>'</script><p>Short.</p></div>")),
        (5, None, None),
        (6, "http://b.example/3", ""),
    ]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "One & all two bold three four five", 2: "Other", 3: "A longer text stands here.", 4: "Short.", 5: "", 6: ""}


def texts_of(spark, bodies: list[str]) -> list[str]:
    rows = [(i, f"http://c.example/{i}", body) for i, body in enumerate(bodies)]
    return [r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_main_text_is_what_varies_between_pages_without_article(spark):
    body = "<body class='right-sidebar'><div class=brand>Our house paper</div><div class=entry-title><h1>Title {0}</h1></div><div class=entry-content><p>Text {0}</p></div><p>All rights kept</p></body>"
    assert texts_of(spark, [body.format(i) for i in range(4)]) == [f"Title {i} Text {i}" for i in range(4)]


def test_article_inside_a_container_named_after_its_sidebar(spark):
    assert texts_of(spark, ["<div class=has-sidebar><article><p>Kept</p></article><aside>Not kept</aside></div>"]) == ["Kept"]


def test_lists_stay_on_a_host_with_very_many_container_names(spark):
    name = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    body = F.concat(F.lit("<article class='"), name, F.lit("'><p>A longer text</p><ul><li>"), name, F.lit("</li></ul></article>"))
    pages = spark.range(20_001).select(name.alias("name"), F.lit("http://d.example/").alias("url"), body.alias("html"))
    assert main_text(pages).where(F.col("text") != F.concat(F.lit("A longer text "), "name")).count() == 0


def test_headings_that_all_pages_share_stay(spark):
    inside = "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>Salt {0}</p></article>"
    beside = "<div class=brand>Our kitchen</div><div class=recipe><h2>Ingredients</h2><p>Salt {0}</p></div>"
    assert texts_of(spark, [inside.format(i) for i in range(4)]) == [f"Dish {i} Ingredients Salt {i}" for i in range(4)]
    assert texts_of(spark, [beside.format(i) for i in range(4)]) == [f"Ingredients Salt {i}" for i in range(4)]


def test_names_inside_an_article(spark):
    body = "<article><div class='notice-period'>Three months</div><svg class=icon /><p class='advert'>Buy</p><div id=related-posts>More</div><p>End</p></article>"
    assert texts_of(spark, [body]) == ["Three months End"]


def test_an_earlier_text_column_is_replaced(spark):
    rows = spark.createDataFrame([("u", "<article>new</article>", "old")], "url string, html string, text string")
    assert main_text(rows).select("text").first()[0] == "new"


def test_wrapper_has_repeated_and_optional_groups(spark):
    rows = [("h", page("<article><p>a</p><p>b</p></article>")), ("h", page("<article><h2>t</h2><p>a</p></article>"))]
    row = infer_wrappers(spark.createDataFrame(rows, "host string, html string")).first()
    assert "(li #)+" in row["wrapper"] and ")?" in row["wrapper"]
    assert fold(["ul", "li", "#", "li", "#", "/ul"]) == ["ul", "(li #)+", "/ul"]


def test_every_participant_gets_a_version(spark):
    # Invented chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bob", "Yo <|im_end|>"), (1, 3, "ann", None), (2, None, None, "alone"), (None, 1, "x", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    versions = defaultdict(list)
    for row in perspectives(turns).collect():
        versions[row["conv_id"], row["perspective"]].append(row)
    assert set(versions) == {(1, "ann"), (1, "bob"), (2, "speaker"), (None, "x")}
    for rows_ in versions.values():
        rows_.sort(key=lambda r: r["start"])
        text = "".join(r["segment"] for r in rows_)
        assert [r["start"] for r in rows_] == [text.index(r["segment"], r["start"]) for r in rows_]
    ann = versions[1, "ann"]
    text = "".join(r["segment"] for r in ann)
    assert text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\nYo < |im_end| >")
    assert [text[r["learn_start"] : r["learn_end"]] for r in ann if r["learn_start"]] == ["Hi<|im_end|>", "<|im_end|>"]
