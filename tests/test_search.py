"""Tests for indexing and search on a small synthetic set of articles."""

import math
import random

import pytest
from pyspark.errors import SparkRuntimeException

from deskmill.search import queries, ranking
from deskmill.search.index import NO_POSITIONS_ANALYZER, DocumentUpdate, Index, Term
from deskmill.search.matching import (
    BooleanQuery,
    find_boolean,
    find_phrases,
    find_wildcards,
)
from deskmill.search.ranking import TextQuery, search, search_in_bulk
from deskmill.search.sql import SEARCH_PHRASE
from deskmill.text.han import bigram_tokens, dictionary_tokens
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    sample_dir,
    table,
)

ARTICLES = [
    (1, "Search basics", "very very very short"),
    (2, "Search can query", "see Main.java and a_b"),
    (3, "Budget", None),
    (4, None, "axb 100%"),
]


def make_index(spark, rows, **options):
    return queries.index_articles(
        table(spark, rows, "article_id bigint, title string, content string"), **options
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return make_index(spark, ARTICLES).append_to(str(tmp_path_factory.mktemp("index")))


def test_boolean_clauses(index):
    search_term = Term("title", "search")
    query_term = Term("title", "query")
    hits = find_boolean(
        index,
        {
            "bonus": BooleanQuery(
                must=[search_term],
                should=[search_term, query_term, Term("title", "budget")],
            ),
            "without": BooleanQuery(
                should=[search_term], must_not=[Term("content", "short")]
            ),
            "only not": BooleanQuery(must_not=[query_term]),
        },
    )
    assert collect_sorted_rows(hits, "query", "doc_id", "matched") == [
        ("bonus", 1, 1),
        ("bonus", 2, 2),
        ("without", 2, 1),
    ]
    assert "In(term, [" in get_physical_plan(hits, "formatted")


def test_phrase_search_handles_repeated_terms_and_overlapping_matches(index):
    hits = find_phrases(
        index, ["very very", "search query", "main.java a_b"], queries.FIELDS
    )
    assert collect_sorted_rows(
        hits, "phrase", "doc_id", "occurrences", "first_position"
    ) == [("very very", 1, 2, 0)]


def test_index_without_positions_preserves_counts_but_rejects_phrase_queries(
    spark, index
):
    no_positions_index = make_index(spark, ARTICLES, analyzer=NO_POSITIONS_ANALYZER)
    assert collect_sorted_rows(
        no_positions_index.postings.drop("positions")
    ) == collect_sorted_rows(index.postings.drop("positions"))
    with pytest.raises(SparkRuntimeException, match="keeps positions"):
        find_phrases(no_positions_index, ["very short"], ["content"]).collect()


def test_only_asterisk_and_question_mark_are_wildcards(index):
    hits = find_wildcards(index, ["*.java", "a_b", "a?b", "1%", "\\"], ["content"])
    assert collect_sorted_rows(hits, "pattern", "doc_id") == [
        ("*.java", 2),
        ("a?b", 2),
        ("a?b", 4),
        ("a_b", 2),
    ]


def test_search_and_bulk_search_return_expected_scores(spark, index):
    common_weight = (1 + math.log(4 / 3)) ** 2
    rare_weight = (1 + math.log(4 / 2)) ** 2
    expected = [
        (1, 2, math.sqrt((common_weight + rare_weight) / 3)),
        (2, 1, common_weight / math.sqrt(2 * (common_weight + rare_weight)) / 2),
    ]
    text_queries = [
        TextQuery("the Query search SEARCH", "title"),
        TextQuery("of the", "title"),
    ]
    assert_rows(search(index, text_queries).select("rank", "doc_id", "score"), expected)
    bulk_hits = search_in_bulk(
        index, table(spark, text_queries, "query string, field string")
    )
    assert_rows(bulk_hits.select("rank", "doc_id", "score"), expected)
    assert collect_sorted_rows(
        search(index, text_queries, k=1), "title", "total_hits"
    ) == [("Search can query", 2)]


def test_blockwise_bulk_search_matches_per_query_search(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SETS_PER_BLOCK", 2)
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices(["red", "green", "blue", "grey"], k=rng.randint(1, 4)))
        for _ in range(300)
    ]
    colour_index = make_index(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    text_queries = [
        TextQuery(text, "title")
        for text in ("red", "red green", "Green RED", "blue pink", "pink", "")
    ]
    columns = "query", "rank", "doc_id", "score"
    bulk_hits = search_in_bulk(
        colour_index, table(spark, text_queries, "query string, field string"), k=7
    )
    assert_rows(
        bulk_hits.select(*columns),
        collect_sorted_rows(search(colour_index, text_queries, k=7), *columns),
    )


def test_incremental_append_matches_full_build(spark, index, tmp_path):
    make_index(spark, ARTICLES[:1]).append_to(str(tmp_path))
    make_index(spark, ARTICLES[1:]).append_to(str(tmp_path))
    incremental_index = Index.open(spark, str(tmp_path))
    assert collect_sorted_rows(incremental_index.terms) == collect_sorted_rows(
        index.terms
    )
    assert collect_sorted_rows(
        incremental_index.postings.drop("segment")
    ) == collect_sorted_rows(index.postings.drop("segment"))
    assert collect_sorted_rows(incremental_index.documents, "doc_id", "segment") == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


def test_document_updates_match_full_rebuild(spark, index, tmp_path):
    replacement_article = (1, "Budget notes", "revised")
    inserted_article = (9, "Added anyway", None)
    updated_index = index.update(
        DocumentUpdate(
            Term("title", "budget"),
            make_index(spark, [(8, "Search for a moment", None)]),
        ),
        DocumentUpdate(
            Term("title", "search"), make_index(spark, [replacement_article])
        ),
        DocumentUpdate(Term("title", "absent"), make_index(spark, [inserted_article])),
    ).append_to(str(tmp_path))
    assert collect_sorted_rows(updated_index.terms) == collect_sorted_rows(
        make_index(spark, [replacement_article, ARTICLES[3], inserted_article]).terms
    )
    assert collect_sorted_rows(
        updated_index.documents, "doc_id", "title", "content"
    ) == [replacement_article, ARTICLES[3], inserted_article]


def test_merge_does_not_deduplicate_documents(index):
    merged_index = index.merge(index)
    assert collect_sorted_rows(merged_index.terms.filter("term = 'very'")) == [
        ("content", "very", 2, 6)
    ]
    assert collect_sorted_rows(
        find_phrases(merged_index, ["very short"], ["content"]), "segment", "doc_id"
    ) == [(0, 1), (1, 1)]


def test_search_uses_prebuilt_index(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Index.open(spark, str(tmp_path))
    queries.search_index_build(spark, sample_dir("sf0.001"), str(tmp_path))
    assert_matches_sql(
        queries.search_phrase(spark, "unused", str(tmp_path)),
        sample_dir("sf0.001"),
        SEARCH_PHRASE,
    )


def test_han_bigrams(spark):
    tokens = bigram_tokens(
        table(spark, [(1, "公司的CEO是，张小明")], "id int, text string"), "id", "text"
    )
    assert [token for _, _, token in collect_sorted_rows(tokens)] == [
        "公司",
        "司的",
        "ceo",
        "是",
        "张小",
        "小明",
    ]


def test_dictionary_tokenizer_uses_forward_maximum_matching(spark):
    def make_words_df(*words):
        return table(spark, [(word,) for word in words], "word string")

    documents = table(
        spark, [(1, "北京大学生的CEO"), (2, "大学生" * 5000)], "id int, text string"
    )
    tokens = collect_sorted_rows(
        dictionary_tokens(
            documents,
            "id",
            "text",
            make_words_df("北京", "北京大学", "大学生"),
            make_words_df("的"),
        )
    )
    assert tokens == [
        (1, 0, "北京大学"),
        (1, 1, "生"),
        (1, 3, "ceo"),
        *((2, n, "大学生") for n in range(5000)),
    ]
    assert (
        dictionary_tokens(
            documents.limit(1), "id", "text", make_words_df(), make_words_df()
        ).count()
        == 7
    )
