"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

Exact duplicates are collapsed first. The distinct texts are indexed in a MinHash LSH forest, and
candidate pairs (see ``forest_search``) are verified against their exact shingles. The search
returns counts and a spanning forest, so similarity classes are computed without enumerating every
pair in a group.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from pointscope.llm.components import find_component_roots
from pointscope.llm.documents import annotate, wrap_with_keys
from pointscope.llm.forest_search import ForestSearch
from pointscope.llm.lsh_forest import ForestConfig, count_distinct_shingles
from pointscope.llm.words import NON_SPACE, tokenize_texts
from pointscope.plans.frames import aggregate, with_sql_columns, union_all
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.sizing import broadcast_if_small
from pointscope.plans.skew import salted_join


def _compute_signatures(
    keyed_docs: DataFrame, forest: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``key, doc_id, digest`` per row, and the LSH labels per distinct text with words."""
    forest.shortest_prefix()

    def compute_features(texts: pa.Array) -> list:
        words = tokenize_texts(texts, NON_SPACE)
        shingles = forest.shingle_hashes(words)
        labels = pa.FixedSizeListArray.from_arrays(
            forest.labels(*shingles).ravel(), forest.n_trees
        )
        return [words.per_text(), count_distinct_shingles(*shingles), labels]

    feature_schema = "n_words BIGINT, size BIGINT, labels ARRAY<BIGINT>"
    signatures = annotate(
        keyed_docs.select("key", "doc_id", "text"), feature_schema, compute_features
    )
    signatures = materialize(
        with_sql_columns(
            signatures, digest="unhex(sha2(coalesce(text, ''), 256))"
        ).drop("text")
    )
    distinct_texts = aggregate(
        signatures.filter("n_words > 0"),
        ["digest", "n_words", "size", "labels"],
        key="min(key)",
        doc_id="min_by(doc_id, key)",
        n_copies="count(*)",
    )
    return signatures.select("key", "doc_id", "digest"), materialize(distinct_texts)


def _find_all_links(search: ForestSearch) -> DataFrame:
    """Run both search passes and union their results. No link is reported twice."""
    first_pass = search.whole_labels()
    groups = first_pass.selectExpr("key", "block AS group", "1L AS group_size", "depth")
    return first_pass.union(search.shorter_prefixes(groups))


def _resolve_roots(matches: DataFrame) -> DataFrame:
    """Return ``key, root`` for every text that is connected to a text with a lower key."""
    edges = matches.filter("root < key").selectExpr("key AS node", "root AS lower")
    return find_component_roots(edges).toDF("key", "root")


def _find_components(search: ForestSearch) -> DataFrame:
    """Compute ``_resolve_roots`` over all links, skipping pairs already in the same class."""
    first_pass = search.whole_labels(connect=True)
    roots = _resolve_roots(first_pass)
    depths_and_roots = union_all([first_pass.select("key", "depth"), roots])
    classes = aggregate(
        depths_and_roots, ["key"], group="coalesce(min(root), key)", depth="min(depth)"
    )
    classes = materialize(classes)
    class_sizes = aggregate(classes, ["group"], group_size="count(*)")
    new_edges = search.shorter_prefixes(
        salted_join(classes, class_sizes, ["group"])
    ).filter("root < key")
    return (
        roots
        if new_edges.isEmpty()
        else _resolve_roots(roots.union(new_edges.select("key", "root")))
    )


def find_similar_pairs(
    docs: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``doc_id, other_doc_id, similarity`` for every linked pair of distinct texts.

    Each text is represented by its first exact duplicate, and the earlier text is on the left. The
    output is quadratic in the size of a near-duplicate group; ``assign_similarity_classes`` avoids
    this.
    """
    with scratch_scope(docs.sparkSession) as retain:
        keyed_docs = wrap_with_keys(docs)
        _, distinct_texts = _compute_signatures(keyed_docs, forest)
        matches = _find_all_links(
            ForestSearch(distinct_texts, keyed_docs, forest, list_links=True)
        )
        doc_ids = distinct_texts.selectExpr("key", "bigint(doc_id) AS doc_id")
        links = matches.join(doc_ids, "key").selectExpr("doc_id", "inline(links)")
        pairs = links.join(doc_ids.toDF("other", "other_doc_id"), "other")
        return retain(pairs.select("doc_id", "other_doc_id", "similarity"))


def assign_similarity_classes(
    docs: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, n_links, n_copies, is_first`` for every document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the
    forest's threshold. Text is split on ASCII whitespace, A-Z are lowercased, and a text with too
    few words forms a single shingle. Every link is verified exactly, and the expected fraction of
    links found is at least the forest's recall.

    A class is a connected component of the link graph, identified by the id of its first document.
    ``n_links`` counts the linked documents, including all their exact duplicates, and ``n_copies``
    counts the rows with identical text. Texts that are null or have no words have no links, and
    each forms its own class with one copy. Duplicate rows count as copies, and only one of them can
    be marked first.
    """
    with scratch_scope(docs.sparkSession) as retain:
        keyed_docs = wrap_with_keys(docs)
        doc_digests, distinct_texts = _compute_signatures(keyed_docs, forest)
        search = ForestSearch(distinct_texts, keyed_docs, forest)
        matches = _find_all_links(search)
        root_ids = search.members.selectExpr("key AS root", "doc_id AS root_id")
        roots = salted_join(_resolve_roots(matches), root_ids, ["root"])
        near_counts = aggregate(matches, ["key"], n_near="sum(n_near)")
        text_classes = (
            distinct_texts.join(roots, "key", "left")
            .join(near_counts, "key", "left")
            .selectExpr(
                "digest",
                "coalesce(root, key) AS first_key",
                "if(root IS NULL, doc_id, root_id) AS class_id",
                "n_copies",
                "n_copies - 1 + coalesce(n_near, 0) AS n_links",
            )
        )
        doc_classes = salted_join(
            doc_digests, text_classes, ["digest"], "left"
        ).selectExpr(
            "doc_id",
            "if(first_key IS NULL, doc_id, class_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(n_copies, 1) AS n_copies",
            "coalesce(first_key = key, true) AS is_first",
        )
        return retain(doc_classes)


def drop_near_duplicates(
    docs: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the first row of each class (see ``assign_similarity_classes``).

    Links are not counted, so the cost is linear in the size of a near-duplicate group.
    """
    keyed_docs = wrap_with_keys(docs)
    with scratch_scope(docs.sparkSession) as retain:
        doc_digests, distinct_texts = _compute_signatures(keyed_docs, forest)
        duplicated_texts = distinct_texts.filter("n_copies > 1").selectExpr(
            "digest", "key AS first_key"
        )
        exact_duplicates = salted_join(
            doc_digests, duplicated_texts, ["digest"]
        ).filter("key > first_key")
        near_duplicates = _find_components(
            ForestSearch(distinct_texts, keyed_docs, forest)
        )
        keys_to_drop = retain(
            exact_duplicates.select("key").union(near_duplicates.select("key"))
        )
    return keyed_docs.join(broadcast_if_small(keys_to_drop), "key", "left_anti").select(
        "row.*"
    )
