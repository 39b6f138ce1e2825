"""Tests for HTML parsing and block labelling. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from cartulary.llm import queries
from cartulary.llm.extraction import extract_main_text, fit_extractor
from cartulary.llm.html_blocks import extract_text_blocks
from cartulary.llm.lstm import SequenceLabeller
from tests.llm.corpus import documents, random_words
from tests.support import get_extract_dir, read_table_rows, values


def pages(spark, html_pages: list):
    return documents(spark, html_pages, html=html_pages)


def random_sentence(seed, count: int = 30) -> str:
    return " ".join(random_words(seed, count)) + "."


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_extractor(queries.table(spark, get_extract_dir("sf0.001"), "pages"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b>\n c<br>d<p>e &amp;lt; &#x41;&copy", ["ab c d", "e &lt; A©"]),
        (
            '<script>x = "</p>"</script><STYLE>p {}</STYLE><!-- <p>no --><title>t</title>yes',
            ["yes"],
        ),
        (
            '<div title="a > b">1 < 2</div><svg/><p hidden>no<p>3<a href="cut',
            ["1 < 2", "3"],
        ),
        (
            "</div><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            ["a", "b", "c", "d"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["inline", "invisible", "broken", "implied", "deep"],
)
def test_extracts_leaf_text_blocks(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = SequenceLabeller(3, width=4)
    model.weights = {name: value.astype(float) for name, value in model.weights.items()}
    features = rng.normal(size=(9, 3))
    lengths = np.array([2, 0, 4, 3])
    labels = rng.random(9) < 0.5

    def compute_loss() -> float:
        predicted = model.predict(features, lengths)
        return -np.log(np.where(labels, predicted, 1 - predicted)).mean()

    for name, gradient in model.gradients(features, lengths, labels).items():
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=gradient.shape)
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_prediction_uses_full_sequence_and_ignores_other_sequences():
    features = np.random.default_rng(0).normal(size=(7, 3))
    model = SequenceLabeller(3)
    batch_predictions = model.predict(features, np.array([3, 4]))
    assert batch_predictions[:3] == pytest.approx(
        model.predict(features[:3], np.array([3]))
    )
    assert batch_predictions[0] != pytest.approx(
        model.predict(features[:2], np.array([2]))[0]
    )


def test_extracts_main_text_from_held_out_pages(spark, labeller):
    folder, expected = get_extract_dir("sf0.01"), []
    for page in read_table_rows(folder, "pages"):
        parts = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], text, len(text)))
    result = extract_main_text(queries.table(spark, folder, "pages"), labeller)
    assert values(result, "page_id", "text", "n_chars") == expected


def test_generalizes_to_unseen_layouts(spark, labeller):
    blocks = [
        "A title",
        random_sentence(1),
        random_sentence(2, 4),
        random_sentence(3, 60),
    ]
    body = f"<h1>{blocks[0]}</h1><p>{blocks[1]}<p>{blocks[2]}</p>{{}}<p>{blocks[3]}</p>"
    menu = "<ul>" + '<li><a href="/">Section</a>' * 6 + "</ul>"
    comments = f'<section id="comments"><h2>Comments</h2><article><p>{random_sentence(4)}</article></section>'
    layouts = [
        f"<header><h1>Site</h1>{menu}</header><main><article>{body.format('')}{comments}</article></main><p>Imprint",
        f"<article>{body.format(f'<div class=ad-slot>{random_sentence(5)}</div><form><p>Sign up now.</form>')}</article>",
        f'<div class="cookieNotice"><p>{random_sentence(6)}</div><div id=content>{body.format("")}</div><div>{random_sentence(7)}',
        f"<div>{menu}</div><div>{body.format('')}</div><aside><p>{random_sentence(8)}</aside><div>{menu}</div>",
        body.format(""),
        f"<article>{body.format('')}</article><article><h3>Next</h3><p>{random_sentence(10)}</article>",
        f"{menu}<div>{body.format('')}</div><div><h3>3 Comments</h3><p>{random_sentence(11)}</div><p>&copy; Some Site",
        f"<form><div class=sidebar-layout><div class=post>{body.format('')}</div><aside><p>{random_sentence(9)}</aside>",
    ]
    assert values(extract_main_text(pages(spark, layouts), labeller), "text") == [
        "\n\n".join(blocks)
    ] * len(layouts)


def test_handles_edge_case_pages_with_empty_training_set(spark):
    labeller = fit_extractor(pages(spark, []))
    paragraphs = [random_sentence(seed, 12) for seed in range(3000)]
    html_pages = [
        None,
        None,
        "",
        "<nav>Home</nav>",
        "<article><p>" + "<p>".join(paragraphs),
    ]
    assert values(extract_main_text(pages(spark, html_pages), labeller), "text") == [
        "",
        "",
        "",
        "",
        "\n\n".join(paragraphs),
    ]
    assert extract_main_text(pages(spark, []), labeller).isEmpty()
