"""Test Merkle tree fingerprints against a reference implementation, and edit localization."""

import hashlib
import zlib
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_rows,
    sort_by_repr,
    collect_sorted_tuples,
)
from viewtrail.llm.fingerprints import (
    fingerprint_documents,
    weighted_jaccard_similarity,
    locate_edits,
    locate_phrase_edits,
    build_merkle_tree,
)


def brute_force_phrases(paragraph: str) -> list[str]:
    words = paragraph.split(" ")
    phrases = [words[:1]]
    for word, next_word in pairwise(words):
        if word == next_word or zlib.crc32((word + next_word).encode()) % 8 == 0:
            phrases.append([])
        phrases[-1].append(next_word)
    return [" ".join(phrase) for phrase in phrases]


def brute_force_root(text: str | None) -> str:
    def sha256_hex(content: str) -> str:
        return hashlib.sha256(content.encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        leaf_hashes = (
            sha256_hex(f"phrase:{phrase}") for phrase in brute_force_phrases(paragraph)
        )
        paragraph_hash = sha256_hex("paragraph:" + "".join(leaf_hashes))
        sections[-1] += paragraph_hash
        if not paragraph or zlib.crc32(paragraph_hash.encode()) % 4 == 0:
            sections.append("")
    return sha256_hex(
        "document:"
        + "".join(sha256_hex(f"section:{section}") for section in sections if section)
    )


def test_edge_case_root_hashes_match_brute_force(spark):
    long_text = "\n".join(map(str, range(50_000)))
    rows = [
        *make_edge_case_rows(),
        (None, "\n"),
        (7, "a\nb"),
        (7, "a\nb"),
        (8, "b\na"),
        (9, long_text),
    ]
    rows += enumerate(
        ["a b", "a  b", " a b", "a b ", long_text.replace("\n", " ")], start=10
    )
    roots = collect_sorted_tuples(
        fingerprint_documents(create_docs_df(spark, rows)), "doc_id", "tree.root"
    )
    assert roots == sort_by_repr(
        (doc_id, brute_force_root(text)) for doc_id, text in rows
    )
    assert len({root for _, root in roots}) == len({text or "" for _, text in rows})


@pytest.mark.parametrize(
    ("one", "other", "expected"),
    [(None, "", 1), ("a\nb", "a\nb", 1), ("a", "b", 0), ("abc\nx", "y\nabc\nabc", 0.5)],
)
def test_similarity_weights_shared_paragraphs_by_length(spark, one, other, expected):
    trees = (build_merkle_tree(F.lit(text)) for text in (one, other))
    assert (
        spark.range(1).select(weighted_jaccard_similarity(*trees)).first()[0]
        == expected
    )


def test_locates_edits_and_preserves_unedited_section_hashes(spark):
    old_paragraphs = [f"paragraph {i}" for i in range(200)]
    new_paragraphs = [
        "a new start",
        *old_paragraphs[:120],
        "changed",
        *old_paragraphs[121:],
    ]
    before_df = fingerprint_documents(
        create_docs_df(
            spark, [(1, "\n".join(old_paragraphs)), (2, "same"), (3, "gone")]
        )
    )
    after_df = fingerprint_documents(
        create_docs_df(
            spark, [(1, "\n".join(new_paragraphs)), (2, "same"), (None, "same")]
        )
    )
    assert collect_sorted_tuples(
        locate_edits(before_df, after_df), "doc_id", "change", "paragraph", "n_chars"
    ) == [
        (1, "added", 0, 11),
        (1, "added", 121, 7),
        (1, "removed", 120, 13),
        (3, "removed", 0, 4),
        (None, "added", 0, 4),
    ]
    section_hashes = (
        set(df.where("doc_id = 1").select("tree.sections.hash").first()[0])
        for df in (after_df, before_df)
    )
    assert len(set.difference(*section_hashes)) <= 3


@pytest.mark.parametrize("words", [[f"word{i}" for i in range(400)], ["again"] * 400])
def test_similarity_detects_partial_overlap_in_long_paragraph(spark, words):
    other_words = [f"other{i}" for i in range(400)]
    original_tree, edited_tree, unrelated_tree = (
        build_merkle_tree(F.lit(" ".join(doc_words)))
        for doc_words in (words, words[:200] + other_words[:200], other_words)
    )
    edited_score, unrelated_score = (
        spark.range(1)
        .select(
            weighted_jaccard_similarity(original_tree, edited_tree),
            weighted_jaccard_similarity(original_tree, unrelated_tree),
        )
        .first()
    )
    assert 0 == unrelated_score < edited_score < 0.5


def test_locates_edit_within_paragraph_at_phrase_level(spark):
    old_words = [f"word{i}" for i in range(1000)]
    new_words = [*old_words[:600], "inserted", *old_words[600:]]
    before_df, after_df = (
        fingerprint_documents(create_docs_df(spark, [(1, "title\n" + " ".join(words))]))
        for words in (old_words, new_words)
    )
    changed_words = {"removed": [], "added": []}
    for edit in locate_phrase_edits(before_df, after_df).collect():
        assert edit.paragraph == 1
        words = new_words if edit.change == "added" else old_words
        changed_words[edit.change] += " ".join(words[edit.first_word :])[
            : edit.n_chars
        ].split()
    assert sorted(changed_words["added"]) == sorted(
        [*changed_words["removed"], "inserted"]
    )
    assert len(changed_words["added"]) < 50


def test_empty_input(spark):
    fingerprints_df = fingerprint_documents(create_docs_df(spark, []))
    assert locate_edits(fingerprints_df, fingerprints_df).count() == 0
    assert locate_phrase_edits(fingerprints_df, fingerprints_df).count() == 0
