"""Document fingerprints as Merkle trees, in built-in functions only.

A document consists of sections, a section of paragraphs, which line feeds separate, and a
paragraph of phrases, which are the leaves. Sections and phrases end where the hash of what stands
there says so, so an edit leaves those around it as they were, even in a text that is one long
paragraph. Each level is hashed under its own tag, so that no paragraph can pose as a section. Two
roots are equal exactly if the texts are, and the branches that differ lead to the edits.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm import documents
from viewtrail.llm.expressions import array_sum, let, named_struct

SECTION_PARAGRAPHS = 4
PHRASE_WORDS = 8

_DIGEST_HEX_LENGTH = 64

_LevelExpanders = Sequence[Callable[[DataFrame], DataFrame]]


def build_merkle_tree(
    text: Column,
    section_paragraphs: int = SECTION_PARAGRAPHS,
    phrase_words: int = PHRASE_WORDS,
) -> Column:
    """A struct with the text's ``root`` hash and its ``sections``.

    A section has a ``hash``, the number of its ``first_paragraph`` and, on average,
    ``section_paragraphs`` ``paragraphs``. Each of those has a ``hash``, ``n_chars`` and
    ``phrases`` of about ``phrase_words`` words, each with a ``hash``, its ``first_word`` and
    ``n_chars``. A null text is one empty paragraph. The work is linear in the length of the text.
    """

    def paragraph(line: Column) -> Column:
        def node(phrases: Column) -> Column:
            digest = _parent_digest("paragraph", phrases)
            return named_struct(hash=digest, n_chars=F.length(line), phrases=phrases)

        return let(
            let(
                F.split(line, " "),
                lambda words: _build_phrase_nodes(words, phrase_words),
            ),
            node,
        )

    def root(sections: Column) -> Column:
        return named_struct(
            root=_parent_digest("document", sections), sections=sections
        )

    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), paragraph)
    return let(
        let(paragraphs, lambda found: _build_section_nodes(found, section_paragraphs)),
        root,
    )


def fingerprint_documents(
    docs: DataFrame,
    section_paragraphs: int = SECTION_PARAGRAPHS,
    phrase_words: int = PHRASE_WORDS,
) -> DataFrame:
    """``doc_id`` and the :func:`merkle_tree` as ``tree`` for every row, whatever its id."""
    tree = build_merkle_tree(
        documents.text_or_empty(), section_paragraphs, phrase_words
    )
    return docs.select(documents.doc_id(), tree.alias("tree"))


def weighted_jaccard_similarity(tree: Column, other: Column) -> Column:
    """The length of the phrases in both trees over that of the phrases in either.

    It is 1 for equal texts and 0 without a common phrase. A phrase counts once however often it
    occurs, together with the space or line feed after it.
    """

    def share(labels: Column) -> Column:
        ours, theirs = labels[0], labels[1]
        return _total_phrase_length(
            F.array_intersect(ours, theirs)
        ) / _total_phrase_length(F.array_union(ours, theirs))

    both = F.array(_leaf_keys(tree), _leaf_keys(other))
    return F.when(tree["root"] == other["root"], 1.0).otherwise(let(both, share))


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """The paragraphs that only one version of a document has, from two tables of fingerprints.

    Returns ``doc_id``, the ``change`` ('removed' or 'added'), and ``section``, ``paragraph`` and
    ``n_chars`` within the version that has the paragraph, both counted from 0 over the document.
    Equal roots and sections are never opened. A paragraph that merely moved is no edit. All
    paragraphs count as edits if the other table lacks the id, or if the id is null.
    """
    edits = _diff_trees(before, after, (_explode_sections, _explode_paragraphs))
    return edits.select("doc_id", "change", "section", "paragraph", "n_chars")


def locate_phrase_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Like :func:`locate_edits`, but for the phrases that only one version has.

    ``n_chars`` is the phrase's length, and ``first_word`` the number of spaces before it in its
    paragraph. Equal paragraphs are never opened.
    """
    edits = _diff_trees(
        before, after, (_explode_sections, _explode_paragraphs, _explode_phrases)
    )
    return edits.select(
        "doc_id", "change", "section", "paragraph", "first_word", "n_chars"
    )


def _digest(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _parent_digest(level: str, children: Column) -> Column:
    return _digest(level, F.array_join(children["hash"], ""))


def _split_into_chunks(
    items: Column,
    ends_run: Callable[[Column], Column],
    node: Callable[[Column, Column], Column],
) -> Column:
    """Cut an array after each item whose number, from 1, ``ends_run``, and after the last.

    Each run becomes the ``node`` of the number of items before it and of its own items.
    """

    def run(start: Column, end: Column) -> Column:
        return let(F.slice(items, start + 1, end - start), lambda own: node(start, own))

    def cut_at(ends: Column) -> Column:
        return F.zip_with(F.slice(F.array_prepend(ends, 0), 1, F.size(ends)), ends, run)

    numbers = F.sequence(F.lit(1), F.size(items))
    return let(F.filter(numbers, lambda n: (n == F.size(items)) | ends_run(n)), cut_at)


def _build_phrase_nodes(words: Column, phrase_words: int) -> Column:
    """Equal neighbours are always parted, or a run of one word might never be cut."""

    def ends_phrase(number: Column) -> Column:
        word = F.element_at(words, number)
        following = F.get(words, number)
        return (word == following) | (
            F.crc32(F.concat(word, following)) % phrase_words == 0
        )

    def phrase(start: Column, own: Column) -> Column:
        return let(
            F.array_join(own, " "),
            lambda text: named_struct(
                hash=_digest("phrase", text), first_word=start, n_chars=F.length(text)
            ),
        )

    return _split_into_chunks(words, ends_phrase, phrase)


def _build_section_nodes(paragraphs: Column, section_paragraphs: int) -> Column:
    def ends_section(number: Column) -> Column:
        last = F.element_at(paragraphs, number)
        return (last["n_chars"] == 0) | (
            F.crc32(last["hash"]) % section_paragraphs == 0
        )

    def section(start: Column, own: Column) -> Column:
        return named_struct(
            hash=_parent_digest("section", own), first_paragraph=start, paragraphs=own
        )

    return _split_into_chunks(paragraphs, ends_section, section)


def _leaf_keys(tree: Column) -> Column:
    """Hash and length in one string: set operations hash strings, but compare structs in pairs."""
    leaves = F.flatten(F.flatten(tree["sections"]["paragraphs"])["phrases"])
    return F.transform(
        leaves, lambda leaf: F.concat(leaf["hash"], leaf["n_chars"].cast("string"))
    )


def _total_phrase_length(labels: Column) -> Column:
    def with_separator(label: Column) -> Column:
        return F.substr(label, F.lit(_DIGEST_HEX_LENGTH + 1)).cast("long") + 1

    return array_sum(F.transform(labels, with_separator))


def _diff_trees(
    before: DataFrame, after: DataFrame, descent: _LevelExpanders
) -> DataFrame:
    removed = _find_unmatched_nodes(before, after, descent).withColumn(
        "change", F.lit("removed")
    )
    return removed.union(
        _find_unmatched_nodes(after, before, descent).withColumn(
            "change", F.lit("added")
        )
    )


def _find_unmatched_nodes(
    trees: DataFrame, others: DataFrame, descent: _LevelExpanders
) -> DataFrame:
    """Descend both tables level by level, keeping only the nodes that the other side lacks."""
    key = ["doc_id", "hash"]
    ours = _select_roots(trees)
    theirs = _select_roots(others)
    ours, theirs = ours.join(theirs, key, "left_anti"), theirs.join(
        ours, key, "left_anti"
    )
    for children in descent:
        theirs = children(theirs)
        ours = children(ours).join(theirs.select(*key).distinct(), key, "left_anti")
    return ours


def _select_roots(trees: DataFrame) -> DataFrame:
    return trees.select("doc_id", F.col("tree.root").alias("hash"), "tree.sections")


def _explode_sections(roots: DataFrame) -> DataFrame:
    opened = roots.select("doc_id", F.posexplode("sections").alias("section", "node"))
    return opened.select("doc_id", "section", "node.*")


def _explode_paragraphs(sections: DataFrame) -> DataFrame:
    opened = sections.select("*", F.posexplode("paragraphs").alias("place", "node"))
    number = F.col("first_paragraph") + F.col("place")
    return opened.select("doc_id", "section", number.alias("paragraph"), "node.*")


def _explode_phrases(paragraphs: DataFrame) -> DataFrame:
    return paragraphs.select("doc_id", "section", "paragraph", F.inline("phrases"))
