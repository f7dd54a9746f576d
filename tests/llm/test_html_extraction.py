"""Tests for HTML main text extraction. The pages defined here are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from apexwatch.llm import queries
from apexwatch.llm.chain_crf import ChainCrf, forward_backward
from apexwatch.llm.html_blocks import extract_text_blocks
from apexwatch.llm.html_extraction import (
    extract_main_text,
    create_synthetic_pages,
    train_extractor,
)
from apexwatch.llm.page_layouts import generate_pages
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import make_df, tuples


@pytest.fixture(scope="module")
def extract(spark):
    model = train_extractor(create_synthetic_pages(spark))

    def extract_texts(*pages: str | None) -> list[str]:
        pages_df = with_conflicting_columns(
            make_df("number INT, html STRING", list(enumerate(pages))), "text"
        )
        return [
            text
            for _, text in tuples(
                pages_df.select(
                    "number", extract_main_text(model, "html").alias("text")
                )
            )
        ]

    return extract_texts


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        emissions, transitions = rng.normal(size=6), rng.normal(size=(2, 2))
        label_sequences = np.array(list(product([0, 1], repeat=6)))
        scores = label_sequences @ emissions + [
            sum(transitions[pair] for pair in pairwise(labels))
            for labels in label_sequences
        ]
        model = ChainCrf(
            {
                str(position): emission
                for position, emission in enumerate(emissions.tolist())
            },
            transitions.tolist(),
        )
        assert model.decode([[str(position)] for position in range(6)]) == list(
            label_sequences[scores.argmax()]
        )
        marginals, transition_counts = forward_backward(
            emissions, transitions, [np.array([position]) for position in range(1, 6)]
        )
        probs = np.exp(scores) / np.exp(scores).sum()
        assert marginals == pytest.approx(probs @ label_sequences)
        assert transition_counts[1, 1] == pytest.approx(
            probs @ (label_sequences[:, 1:] * label_sequences[:, :-1]).sum(axis=1)
        )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>bo</b>ld\n\t word<br>next<p>open<li>x<li>y",
            ["a bold word", "next", "open", "x", "y"],
        ),
        ("&lt;p&gt; &amp;amp; &#233;&#xe9;&nbsp;&copy", ["<p> &amp; éé ©"]),
        (
            '<title>t</title><p>a<script>var s="</p>";</script><!-- <p>c --><style>p{}</style>b</p>',
            ["ab"],
        ),
        (
            '<p title="a > b">1 < 2<span hidden>no</span></p><div style="display: none"><p>no</div>yes',
            ["1 < 2", "yes"],
        ),
        ("<![unknown[ x ]]></div></b>\ufeffkept<script>never closed", ["\ufeffkept"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["unclosed", "references", "scripts", "hidden", "malformed", "deep"],
)
def test_splits_visible_text_on_block_tags(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


def test_extracts_article_from_handwritten_layouts(extract):
    body = f"<h1>A title</h1><p>{prose(1)}</p><p>Yes.</p><ul><li>One item</li></ul><p>{prose(2)}</p>"
    semantic_page = f"""<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class=cookie-bar>{prose(3, 20)}</div>
        <main><article>{body}<div class="ad-slot">{prose(4, 20)}</div></article>
        <section id=comments><article><p>{prose(5, 300)}</p></article></section></main>
        <aside><p>{prose(6)}</p></aside><form><label>Mail</label><input></form><footer>{prose(7, 10)}</footer>"""
    css_class_page = f"""<div id=topMenu><a href=/>Home</a></div><div class="wrap has-sidebar"><div class=entry>{body}</div>
        <div class=post-comments><p>{prose(5)}</p></div><div class=sidebar>{prose(6)}</div></div>"""
    plain_page = f"<div><a href=/>Home</a> <a href=/a>About</a></div><div>{body}</div><div>&copy; Site</div>"
    assert (
        extract(semantic_page, css_class_page, plain_page)
        == [f"A title\n{prose(1)}\nYes.\nOne item\n{prose(2)}"] * 3
    )


def test_headline_distinguishes_article_from_longer_unmarked_comments(extract):
    header = (
        "<div><h1>Site</h1></div><div><a href=/>Home</a> <a href=/a>About</a></div>"
    )
    comments = "".join(
        f"<h4>Reader</h4><p>{prose(seed, 90)}</p>" for seed in range(3, 7)
    )
    articles = (
        f"<h1>A title</h1><{tag}>{prose(1)}</{tag}><{tag}>{prose(2)}</{tag}>"
        for tag in ("p", "div")
    )
    pages = [
        f"{header}<div>{article}</div><div>{comments}</div><div>&copy; Site</div>"
        for article in articles
    ]
    assert extract(*pages) == [f"A title\n{prose(1)}\n{prose(2)}"] * 2


def test_held_out_layouts_are_extracted_accurately(extract):
    pages, expected_texts = zip(*generate_pages(200, seed=1), strict=True)
    line_sets = [
        (set(a.split("\n")), set(b.split("\n")))
        for a, b in zip(extract(*pages), expected_texts, strict=True)
    ]
    assert (
        sum(len(actual & expected) for actual, expected in line_sets)
        / sum(len(actual | expected) for actual, expected in line_sets)
        > 0.97
    )


def test_handles_empty_duplicate_and_very_long_pages(extract):
    lines = [prose(seed, 20) for seed in range(5000)]
    long_page = f"<article><p>{'<p>'.join(lines)}</article>"
    assert (
        extract(None, "", "<script>x</script>", "<nav>Home</nav>", long_page, long_page)
        == [""] * 4 + ["\n".join(lines)] * 2
    )


def test_query_returns_article_text_for_every_page(spark, sample_dir):
    expected = []
    for page_id, url, page in tuples(pq.read_table(f"{sample_dir}/pages.parquet")):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected.append(
            (page_id, url, text := "\n".join(filter(None, lines)), len(text))
        )
    assert tuples(queries.page_texts(spark, sample_dir)) == expected
