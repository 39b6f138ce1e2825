"""Main text extraction from web pages using a recurrent sequence labeller.

A bidirectional LSTM encodes a page's leaf blocks from tag-path and hashed-word features, and labels each block in
the context of the whole page (based on Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence
labeling model", 2020). Training is weakly supervised: labels come from pages whose markup identifies the article.
Those pages are augmented by varying the layout and masking some or all landmarks, so the model also generalises
to pages without them.
"""

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.llm.batches import with_text_annotations
from cartulary.llm.html_blocks import (
    ARTICLE,
    BOILERPLATE,
    CONTENT,
    HEADER,
    HEADING_TAGS,
    Block,
    extract_text_blocks,
)
from cartulary.llm.lstm import SequenceLabeller
from cartulary.llm.words import WordBatch, lengths_to_offsets, unicode_alphabet

PATH_CELLS, WORD_CELLS = 64, 32
_LANDMARKS = (ARTICLE, CONTENT, BOILERPLATE, HEADER)
# Feature vector layout: landmark flags, scalar features, hashed tag path, hashed words.
_ARTICLE, _CONTENT, _BOILERPLATE, _HEADER, _OUTSIDE = range(5)
_LINK_SHARE, _HEADING, _PARAGRAPH, _SENTENCE, _COPYRIGHT, _LENGTH = range(5, 11)
_PATH_SLICE = slice(_LENGTH + 1, _LENGTH + 1 + PATH_CELLS)
_INPUT_DIM = _PATH_SLICE.stop + WORD_CELLS
_PAGES_PER_STEP = 32


def fit_extractor(
    pages: DataFrame, max_pages: int = 400, max_blocks: int = 200, steps: int = 200
) -> SequenceLabeller:
    """Train a labeller on the ``html`` column of a bounded sample of pages.

    Samples up to ``max_pages`` pages with an article or main tag, selected by a hash of their HTML, and up to
    ``max_blocks`` evenly spaced blocks per page. Falls back to a built-in template if no page qualifies.
    """

    def serialise_features(htmls):
        parsed_pages = [extract_text_blocks(page) for page in htmls]
        downsampled_pages = [
            blocks[:: len(blocks) // max_blocks + 1] for blocks in parsed_pages
        ]
        return [
            [build_block_features([blocks]).tobytes() for blocks in downsampled_pages]
        ]

    eligible_df = pages.select("html").where(
        F.col("html").contains("<article") | F.col("html").contains("<main")
    )
    hashes_df = (
        eligible_df.select(F.xxhash64("html").alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
    )
    sample_df = eligible_df.join(
        F.broadcast(hashes_df), F.xxhash64("html") == F.col("draw")
    ).dropDuplicates(["draw"])
    features = (
        with_text_annotations(
            sample_df, "html", serialise_features, "vectors binary", ["draw"]
        )
        .toArrow()
        .sort_by("draw")["vectors"]
    )
    examples = [
        np.frombuffer(page, np.float32).reshape(-1, _INPUT_DIM)
        for page in features.to_pylist()
        if page
    ]
    labeller = SequenceLabeller(_INPUT_DIM)
    labeller.fit(
        _iter_training_batches(
            examples or [build_block_features([extract_text_blocks(_TEMPLATE_HTML)])]
        ),
        steps,
    )
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: SequenceLabeller, keep: list[str] | None = None
) -> DataFrame:
    """Add a ``text`` column with the article blocks of each full ``html``, in order and separated by blank lines.

    Also adds ``n_chars`` (text length in code points), ``n_blocks`` and ``n_kept``. Null or empty HTML produces
    empty text, and malformed markup is parsed on a best-effort basis. Each row's result depends only on its HTML.
    The ``keep`` columns (all if None) are passed through, except those that share a name with an added column.
    Empty input produces empty output.
    """
    labeller_bc = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(htmls):
        blocks = [extract_text_blocks(page) for page in htmls]
        lengths = np.array([len(page) for page in blocks])
        labels = np.split(
            labeller_bc.value.predict(build_block_features(blocks), lengths) >= 0.5,
            lengths_to_offsets(lengths)[1:-1],
        )
        main_blocks = [
            [block.text for block, is_main in zip(*page) if is_main]
            for page in zip(blocks, labels)
        ]
        texts = ["\n\n".join(page) for page in main_blocks]
        return (
            texts,
            [len(text) for text in texts],
            lengths,
            [len(page) for page in main_blocks],
        )

    return with_text_annotations(
        pages,
        "html",
        extract,
        "text string, n_chars long, n_blocks long, n_kept long",
        keep,
    )


def build_block_features(pages: list[list[Block]]) -> np.ndarray:
    """Return a feature matrix with one row per block across all pages."""
    blocks = [block for page in pages for block in page]
    features = np.zeros((len(blocks), _INPUT_DIM), np.float32)
    if not blocks:
        return features
    texts, paths, landmarks, link_densities, *_ = zip(*blocks)
    words = WordBatch(list(texts), unicode_alphabet())
    word_counts = np.diff(words.bounds)
    page_lengths = [len(page) for page in pages]
    features[:, : _PATH_SLICE.stop] = [_encode_path(path) for path in paths]
    features[:, :_OUTSIDE] = (np.array(landmarks)[:, None] & _LANDMARKS) > 0
    for page in np.split(features, lengths_to_offsets(page_lengths)[1:-1]):
        _mark_blocks_outside_content(page)
    features[:, _LINK_SHARE] = link_densities
    features[:, _SENTENCE] = [text[-1] in ".!?。" for text in texts]
    features[:, _COPYRIGHT] = ["©" in text[:20] for text in texts]
    features[:, _LENGTH] = np.tanh(np.log1p(word_counts) / 4)
    buckets = words.owners * WORD_CELLS + (words.hashes & WORD_CELLS - 1).view(np.int64)
    bag_of_words = np.bincount(buckets, minlength=len(blocks) * WORD_CELLS).reshape(
        -1, WORD_CELLS
    )
    features[:, _PATH_SLICE.stop :] = bag_of_words / (word_counts[:, None] + 8)
    return features


@lru_cache(maxsize=4096)
def _encode_path(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    vector = np.zeros(_PATH_SLICE.stop, np.float32)
    tag = path[-1][0] if path else ""
    vector[
        [
            _PATH_SLICE.start + zlib.crc32(token.encode()) % PATH_CELLS
            for element in path
            for token in element
        ]
    ] = 0.25
    vector[_HEADING], vector[_PARAGRAPH] = tag in HEADING_TAGS, tag == "p"
    return vector


def _mark_blocks_outside_content(page: np.ndarray) -> None:
    """Flag, in place, the blocks outside the most specific content landmark on the page.

    If the content does not start with a heading, a heading immediately before it is treated as its title.
    """
    for landmark in (_ARTICLE, _CONTENT):
        if (is_inside := page[:, landmark] > page[:, _BOILERPLATE]).any():
            if (first := is_inside.argmax()) and page[first - 1, _HEADING] > page[
                first, _HEADING
            ]:
                page[first - 1, [_ARTICLE, _CONTENT]] = page[
                    first, [_ARTICLE, _CONTENT]
                ]
            page[:, _OUTSIDE] = 1 - page[:, landmark]
            return
    page[:, _OUTSIDE] = 0


def _derive_article_labels(page: np.ndarray) -> np.ndarray:
    """Derive weak training labels from the page's landmarks."""
    is_site_header = page[:, _HEADER] > page[:, _CONTENT]
    return (
        (page[:, _BOILERPLATE] + page[:, _OUTSIDE] == 0)
        & ~is_site_header
        & ~_is_link_heavy(page)
    )


def _is_link_heavy(page: np.ndarray) -> np.ndarray:
    return (page[:, _LINK_SHARE] > 0.8) & (page[:, _HEADING] + page[:, _PARAGRAPH] == 0)


def _iter_training_batches(examples: list[np.ndarray]) -> Iterator[tuple]:
    rng = np.random.default_rng(0)
    labelled_pages = [(page, _derive_article_labels(page)) for page in examples]
    while True:
        indices = rng.integers(len(labelled_pages), size=_PAGES_PER_STEP)
        pages, labels = zip(*(_augment_page(*labelled_pages[i], rng) for i in indices))
        yield np.vstack(pages), np.array([len(page) for page in pages]), np.concatenate(
            labels
        )


def _augment_page(
    page: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly augment a page to simulate another site's layout, returning its features and block labels."""
    mask_content, mask_all, article_only, vary_tags, add_prose, add_lists = rng.random(
        6
    ) < (0.4, 0.3, 0.15, 0.4, 0.6, 0.3)
    is_sampled = (
        rng.random(len(page)) < min(rng.uniform(0.3, 1.5), 24 / len(page))
    ) & (labels | ~article_only)
    is_sampled[labels.argmax()] = True
    page = page[is_sampled]
    labels = labels[is_sampled]
    if add_lists:
        page, labels = _insert_boilerplate(
            page, labels, page[_is_link_heavy(page)], None, rng
        )
    if add_prose and not mask_all:
        # Comments, notices and teasers resemble article text and differ only by their position in the markup.
        prose = page[rng.integers(len(page), size=rng.integers(1, 8))]
        page, labels = _insert_boilerplate(
            page, labels, prose, rng.choice([_BOILERPLATE] * 3 + [_HEADER]), rng
        )
    if vary_tags:
        is_prose = (page[:, _HEADING] == 0) & ~_is_link_heavy(page)
        page[is_prose, _PARAGRAPH] = rng.random(is_prose.sum()) < rng.choice(
            [0, 0.5, 1]
        )
    page[:, _PATH_SLICE] *= rng.random(PATH_CELLS) < (0.5 if not mask_all else 0)
    page[:, _PATH_SLICE] += np.float32(0.25) * (
        rng.random((len(page), PATH_CELLS)) < rng.uniform(0, 0.1)
    )
    page[:, _ARTICLE] *= rng.random() < 0.6
    if mask_all or mask_content:
        page[:, [_ARTICLE, _CONTENT, _OUTSIDE]] = 0
    else:
        page[
            page[:, _OUTSIDE] > rng.random(len(page)) * 3, _BOILERPLATE : _HEADER + 1
        ] = 0
        page[labels & (rng.random(len(page)) < 0.1), _HEADER] = 1
        # A <main> element may contain more than the article.
        page[rng.random(len(page)) < 0.3, _CONTENT] = 1
    if mask_all:
        page[:, [_BOILERPLATE, _HEADER]] = 0
    return page, labels


def _insert_boilerplate(
    page, labels, blocks: np.ndarray, landmark: int | None, rng: np.random.Generator
) -> tuple:
    """Insert negative examples at a random position, inheriting the landmarks there and adding ``landmark``."""
    position = rng.integers(len(page) + 1)
    blocks = blocks.copy()
    blocks[:, : _OUTSIDE + 1] = page[max(position - 1, 0), : _OUTSIDE + 1]
    if landmark == _HEADER:
        blocks[:, : _OUTSIDE + 1] = 0, 0, 0, 1, 1
    elif landmark:
        blocks[:, landmark] = 1
    return np.insert(page, position, blocks, axis=0), np.insert(
        labels, position, np.zeros(len(blocks), bool)
    )


_TEMPLATE_HTML = (
    "<header>Site name</header><nav>"
    + '<li><a href="/">Section</a>' * 5
    + "</nav><article><h1>The title</h1>"
    + "".join(f"<p>{'A sentence of the article. ' * count}" for count in (6, 1, 12, 3))
    + "</article><aside>More to read</aside><footer>Contact and terms</footer>"
)
