"""Spelling variants: words one edit apart, each led to the spelling that is far more frequent.

Two words are near if one inserted, deleted or replaced character turns one
into the other. A word's *form* is its most frequent near word, if that occurs
``MIN_RATIO`` times as often at least; following forms to the end gives its
*root*.

Near words are found by their letter counts. One edit raises at most one count
by one and lowers at most one, so the counts of near words lie within an L1
distance of two. The words of each length form a k-d tree over these counts:

* the top of each tree is grown from a bounded sample and cuts the words into
  cells of about ``CELL_WORDS``, one cell to a task. A word lives in one cell and
  visits every cell of its own and the next length whose box its edits can reach;
* a task grows the rest of the tree, prunes its boxes in the same way, and
  compares letter by letter what is left.

Leaves are numbered from the lowest counts up. In its own length, a word visits
no leaf before the one it lives in, so each pair meets once.

The sample decides only how even the cells are: no near pair is lost. Words of
equal letter counts cannot be cut apart and stay in one cell. Pairs are never
stored; a cell passes on one row for each word, with its number of near words
and the best of them. NULL texts have no words, an empty table has no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10
SAMPLE_WORDS = 50_000     # words, on average, that the tops of the trees are grown from
CELL_WORDS = 20_000
_LETTER = "[A-Za-zÀ-ÿ]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LEAF = 48                # words of a leaf that are compared one by one
_DIMENSIONS = 32          # a to z, and six for all other characters
_COMPARED = 1 << 21       # pairs compared at once
_MAX_ROUNDS = 8           # doublings of a chain of forms; each form is MIN_RATIO times as frequent as the last word


def letters(words: pa.Array, length: int) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter stands in each row of ``codes``."""
    n = len(codes)
    dimension = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % 6).astype(np.int64)
    return np.bincount((np.arange(n)[:, None] * _DIMENSIONS + dimension).ravel(), minlength=n * _DIMENSIONS).reshape(n, _DIMENSIONS)


def grow(counts: np.ndarray, leaf: int, first: int = 0) -> tuple[object, int]:
    """A k-d tree with at most ``leaf`` points in a leaf, and the next free leaf number.

    A node is ``(dimension, cut, low, high, split)``: ``low`` holds the counts up to ``cut``, and leaves from
    number ``split`` on are in ``high``. A leaf is its number.
    """
    if len(counts) > leaf:
        dimension = int(counts.var(axis=0).argmax())
        values = counts[:, dimension]
        cut = min(int(np.median(values)), int(values.max()) - 1)
        if cut >= values.min():
            low, split = grow(counts[values <= cut], leaf, first)
            high, first = grow(counts[values > cut], leaf, split)
            return (dimension, cut, low, high, split), first
    return first, first + 1


def visit(tree: object, counts: np.ndarray, removed: int, since: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``(leaf, rows)``: the rows of ``counts`` that one added letter and ``removed`` taken ones can bring into each leaf.

    A row visits no leaf before number ``since``.
    """
    none = np.zeros(len(counts), np.int64)
    todo = [(tree, np.arange(len(counts)), none, none, {})]
    while todo:
        node, rows, more, less, box = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        dimension, cut, low, high, split = node
        own = counts[rows, dimension]
        floor, ceiling = box.get(dimension, (0, np.iinfo(np.int64).max))
        down = less + np.maximum(own - cut, 0) - np.maximum(own - ceiling, 0)
        up = more + np.maximum(cut + 1 - own, 0) - np.maximum(floor - own, 0)
        near = (down <= removed) & (since[rows] < split)
        todo.append((low, rows[near], more[near], down[near], box | {dimension: (floor, cut)}))
        near = up <= 1
        todo.append((high, rows[near], up[near], less[near], box | {dimension: (cut + 1, ceiling)}))


def home(tree: object, counts: np.ndarray) -> np.ndarray:
    """The leaf that each row of ``counts`` lies in."""
    out, todo = np.zeros(len(counts), np.int64), [(tree, np.arange(len(counts)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, int):
            out[rows] = node
        else:
            dimension, cut, low, high, _ = node
            small = counts[rows, dimension] <= cut
            todo += [(low, rows[small]), (high, rows[~small])]
    return out


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes the row of ``b`` by one replaced letter, or by one inserted if ``b`` is longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    end = np.ones((len(a), 1), bool)
    same_start = np.hstack((a != b[:, :-1], end)).argmax(axis=1)
    same_end = np.hstack(((a != b[:, 1:])[:, ::-1], end)).argmax(axis=1)
    return same_start + same_end >= a.shape[1]


def _packed(counts: np.ndarray) -> np.ndarray:
    """Two numbers for each row, whose differing bits never exceed the L1 distance: a bit for each letter's 1st to 4th use."""
    bits = np.stack([counts > i for i in range(4)], axis=1).reshape(len(counts), -1)
    return np.packbits(bits, axis=1).view(np.uint64)


class Found:
    """Number of near words of each word of a cell, and the best of them."""

    def __init__(self, priority: np.ndarray):
        self.priority, self.near = priority, np.zeros(len(priority), np.int64)
        self.best = np.full(len(priority), len(priority), np.int64)

    def add(self, words: np.ndarray, others: np.ndarray) -> None:
        self.near += np.bincount(words, minlength=len(self.near))
        np.minimum.at(self.best, words, self.priority[others])


def _search(found: Found, words: tuple[np.ndarray, ...], leaf: np.ndarray, tree: object, asking: tuple[np.ndarray, ...],
            since: np.ndarray) -> None:
    """Compare the ``asking`` words with the ``words`` in the leaves of a tree.

    Both are given as row numbers, letters and letter counts. Asking words that live in the tree have their leaf in
    ``since``, others -1.
    """
    (points, codes, counts), (rows_asking, asking_codes, asking_counts) = words, asking
    order = np.argsort(leaf, kind="stable")
    starts = np.searchsorted(leaf[order], np.arange(leaf.max() + 2))
    packed, asking_packed = _packed(counts), _packed(asking_counts)
    removed = int(codes.shape[1] == asking_codes.shape[1])
    for number, rows in visit(tree, asking_counts, removed, since):
        members = order[starts[number]:starts[number + 1]]
        step = max(1, _COMPARED // len(members))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            apart = np.bitwise_count(asking_packed[some, None, 0] ^ packed[None, members, 0])
            a, b = np.divmod(np.flatnonzero(apart <= 1 + removed), len(members))
            a, b = some[a], members[b]
            once = (since[a] != number) | (rows_asking[a] < points[b])  # words of one leaf ask each other
            a, b = a[once], b[once]
            close = np.bitwise_count(asking_packed[a] ^ packed[b]).sum(axis=1) <= 1 + removed
            a, b = a[close], b[close]
            near = one_edit_apart(asking_codes[a], codes[b])
            a, b = rows_asking[a[near]], points[b[near]]
            found.add(a, b)
            found.add(b, a)


def _search_cell(table: pa.Table) -> pa.Table:
    """Near words of all words in a cell: those that live here, and the visitors."""
    words, n = table.column("word").combine_chunks(), table.column("n").to_numpy()
    lives, length = table.column("lives").to_numpy(zero_copy_only=False), table.column("length")[0].as_py()
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    ranked = pc.sort_indices(pa.table({"n": n, "word": words}), sort_keys=[("n", "descending"), ("word", "ascending")]).to_numpy()
    priority = np.empty(len(ranked), np.int64)
    priority[ranked] = np.arange(len(ranked))
    found, points = Found(priority), np.flatnonzero(lives)
    if len(points):
        codes = letters(words.take(points), length)
        counts = letter_counts(codes)
        tree, _ = grow(counts, _LEAF)
        since = np.full(len(words), -1)
        since[points] = leaf = home(tree, counts)
        for size in (length, length - 1):
            asking = np.flatnonzero(sizes == size)
            if len(asking):
                asking_codes = letters(words.take(asking), size)
                _search(found, (points, codes, counts), leaf, tree, (asking, asking_codes, letter_counts(asking_codes)), since[asking])
    hit = np.flatnonzero(found.near)
    best = ranked[found.best[hit]]
    return pa.table({"word": words.take(hit), "n_near": found.near[hit], "near": words.take(best), "near_n": n[best]})


def _router(trees: dict[int, object]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sends each word to the cell it lives in and to all cells it has to visit."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.utf8_length(batch.column("word")).to_numpy(zero_copy_only=False)
            for length in np.unique(sizes).tolist():
                part = batch.take(np.flatnonzero(sizes == length))
                counts = letter_counts(letters(part.column("word"), length))
                own = home(trees.get(length, 0), counts)
                for other in (length, length + 1):
                    same = other == length
                    for cell, rows in visit(trees.get(other, 0), counts, int(same), own if same else np.full(len(own), -1)):
                        some = part.take(rows)
                        yield pa.record_batch([pa.array(np.full(len(rows), other)), pa.array(np.full(len(rows), cell)),
                                               pa.array((own[rows] == cell) & same), some.column("word"), some.column("n")],
                                              names=["length", "cell", "lives", "word", "n"])
    return run


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` for each word of ``counts (word, n)`` that has near words.

    ``near`` is the most frequent of them, the smallest in code-point order if several are. Words are
    distinct and neither NULL nor empty.
    """
    counts = counts.select("word", F.col("n").cast("long").alias("n")).checkpoint()
    total = counts.count()
    picked = F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < SAMPLE_WORDS  # so many words on average
    sample = pa.array([r.word for r in counts.select("word").where(picked).collect()], pa.string())
    leaf = max(4, SAMPLE_WORDS * CELL_WORDS // max(total, SAMPLE_WORDS)) if total > CELL_WORDS else max(total, 1)
    sizes = pc.utf8_length(sample).to_numpy(zero_copy_only=False)
    trees, cells = {}, 0
    for length in np.unique(sizes).tolist():
        trees[length], size = grow(letter_counts(letters(sample.take(np.flatnonzero(sizes == length)), length)), leaf)
        cells += size
    visits = (counts.mapInArrow(_router(trees), "length long, cell long, lives boolean, word string, n long")
              .repartition(max(cells, 1), "length", "cell"))  # a fixed number: small cells take time too
    found = visits.groupBy("length", "cell").applyInArrow(_search_cell, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best"))
            .select("word", "n_near", F.col("_best.word").alias("near"), (-F.col("_best.n")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each word of ``forms (word, form)``: the end of its chain, found by doubling."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(_MAX_ROUNDS):
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if reached.join(ahead, "root", "left_semi").isEmpty():
            return reached
        reached = reached.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root")).checkpoint()
    raise RuntimeError(f"chains of forms did not end within {_MAX_ROUNDS} doublings")


def text_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """``(doc_id, word)``: each run of at least ``min_length`` Latin letters in the whole texts of ``docs``, with A to Z in lower case."""
    lowered = F.translate("text", _UPPER, _LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"{_LETTER}{{{min_length},}}"), F.lit(0))).alias("word"))


def spelling_forms(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each distinct word of ``words (word)``, one row per occurrence.

    Only words of ``min_length`` characters and ``min_count`` occurrences take part. ``form`` and ``form_n`` are
    NULL for a word that has no form; it is its own ``root``.
    """
    counts = (words.where(F.char_length("word") >= max(min_length, 1)).groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_count).checkpoint())
    follows = F.col("near_n") >= MIN_RATIO * F.col("n")
    known = (counts.join(near_words(counts), "word", "left")
             .select("word", F.when(follows, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(follows, F.col("near_n")).alias("form_n")).checkpoint())
    roots = _roots(known.where("form IS NOT NULL"))
    return (known.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
