"""Tests for main text extraction on synthetic pages with layouts not seen in training."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, rand

from dockwise.llm.decision_tree import Split, fit_tree, predict
from dockwise.llm.html_blocks import extract_text_blocks
from dockwise.llm.main_text import (
    extract_main_text,
    read_labelled_blocks,
    train_block_tree,
)
from tests.builders import values
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns

LONG = " ".join(["story"] * 40)
OTHER = " ".join(["chatter"] * 30)
LINKS = "".join(f'<li><a href="/{n}">Link {n}</a>' for n in range(4))

PAGES = {
    "semantic": (
        f"""<!DOCTYPE html><title>a < b</title><style>p{{}}</style><script>x="</p>"</script>
        <header><h1><a href=/>Site</a></h1></header><nav><ul>{LINKS}</ul></nav><!-- <p>old</p> -->
        <div id=cookieNotice>{OTHER}</div><main><article class="tag-social"><header><h1>Title</h1>
        </header><p><b>Fish &amp;\n chips&nbsp;&#x1F600; &lt;b&gt;<br><p>un<i>broken</i><br>line
        <div class="ad-slot">{OTHER}</div><p title="a>b">{LONG} <a href=x>source</a>.
        <p hidden>unseen<p>End.<form><label>Mail</label><button>Go</button></form><ul>{LINKS}</ul>
        </article><section id="comments"><article>{OTHER}</article></section></main>
        <aside>{OTHER}</aside><div>{OTHER}</div><footer>&copy; us""",
        f"Title\nFish & chips 😀 <b>\nunbroken line\n{LONG} source.\nEnd.",
    ),
    "unmarked": (
        f"""<TABLE><TR><TD>Our shop<TD><ul>{LINKS}</ul><TD><H2>The title</H2><P>{LONG}<P>Quite so.
        <P>{LONG}<BR><BR>{LONG}</TABLE><ul>{LINKS}</ul>All rights reserved""",
        f"The title\n{LONG}\nQuite so.\n{LONG}\n{LONG}",
    ),
    "wrapped": (
        f"""<body class="has-sidebar"><form><div class="sidebar-layout"><div class="post"><h1>Title
        </h1><p>{LONG}</p></div><div class="sidebar">Short note</div></div></form>""",
        f"Title\n{LONG}",
    ),
    "long": ("<article>" + "<div><p>again" * 50_000, "\n".join(["again"] * 50_000)),
    "cut off": ("<article><p>Kept &#" + "9" * 5000 + ';</p><a href="', "Kept �"),
    "no article": (f"<nav>{LINKS}</nav><script>never closed", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(read_labelled_blocks(spark))


@pytest.fixture(scope="module")
def extracted(spark, tree):
    rows = [(name, html) for name, (html, _) in PAGES.items()]
    pages_df = spark.createDataFrame(rows * 2, "name string, html string")
    result_df = extract_main_text(with_conflicting_columns(pages_df, "text"), tree)
    assert set(CONFLICTING_COLUMNS) < set(result_df.columns)
    return values(result_df, "name", "text")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    assert [text for page, text in extracted if page == name] == [PAGES[name][1]] * 2


def test_tree_uses_neighbouring_block_features(tree):
    assert "previous_" in repr(tree) and "next_" in repr(tree)


def test_neighbour_features_do_not_override_markup_region_for_prose(spark, tree):
    random_columns = {"is_heading": floor(2 * rand(0))}
    for seed, prefix in enumerate(["", "previous_", "next_"]):
        random_columns[f"{prefix}link_density"] = rand(10 + seed)
        random_columns[f"{prefix}words"] = floor(200 ** rand(20 + seed))
    blocks_df = spark.range(20_000).withColumns(
        random_columns | {"region": col("id") % 4 + 1}
    )
    features = {name: col(name) for name in blocks_df.columns}
    classified_df = blocks_df.withColumn("kept", predict(tree, features))
    assert classified_df.where(
        "if(kept, region <= 2, region = 4 AND link_density < 0.5)"
    ).isEmpty()


def test_fit_tree_recovers_labelling_rule():
    pdf = pd.DataFrame(
        np.random.default_rng(0).integers(10, size=(500, 3)), columns=list("abc")
    )
    tree = fit_tree(
        pdf, ((pdf.a > 6) & (pdf.c <= 4)).to_numpy(), max_depth=5, min_leaf=1
    )
    assert tree == Split("a", 6.5, False, Split("c", 4.5, True, False))


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &;#!-ap", "<p>", "</div>", "<svg>", "<nav>", "<h1>"])
    )
)
@settings(deadline=None, max_examples=500)
def test_arbitrary_markup_yields_well_formed_blocks(parts):
    for block in extract_text_blocks("".join(parts)):
        assert block.text.split(" ") == block.text.split()
        assert 0 <= block.link_words <= block.words


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "</div>", "<nav>x", "<a b= ", "&"]
)
def test_pathological_html_parses_in_linear_time(piece):
    assert len(extract_text_blocks(piece * 100_000)) <= 100_000


def test_empty_tables(spark, tree):
    assert (
        extract_main_text(spark.createDataFrame([], "html string"), tree).count() == 0
    )
    assert train_block_tree(read_labelled_blocks(spark).limit(0)) is True
