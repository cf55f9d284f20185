"""Tests for boilerplate removal against a pure-Python reference implementation of the template tree."""

import math
import re
from collections import Counter, defaultdict

from deskmill.llm import queries
from deskmill.llm.line_templates import dedup_lines, find_recurring_templates
from tests.llm.brute_force import make_corpus, random_text, without_broadcasts
from tests.recording import recorded
from tests.support import (
    assert_rows,
    assert_scalable_plans,
    read_rows_as_dicts,
    sample_dir,
)


def reference_remove_templates(rows):
    tree = defaultdict(list)
    docs_by_template = defaultdict(set)
    for text in {text or "" for _, text in rows}:
        for tokens in set(map(tokens_of, text.split("\n"))) - {()}:
            tree[len(tokens), *tokens[:3]].append((text, tokens))
    templates = {}
    for leaf in tree.values():
        support = Counter(field for _, tokens in leaf for field in enumerate(tokens))
        for text, tokens in leaf:
            supports = [support[field] for field in enumerate(tokens)]
            line_support = sorted(supports)[-math.ceil(len(tokens) * 7 / 10)]
            if line_support >= 5:
                templates[tokens] = tuple(
                    token if 2 * n > line_support else "<*>"
                    for token, n in zip(tokens, supports)
                )
                docs_by_template[templates[tokens]].add(text)
    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        removed = {
            i
            for i, line in enumerate(lines)
            if len(docs_by_template[templates.get(tokens_of(line))]) >= 5
        }
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, cleaned_text, len(lines), len(removed), sorted(removed)


def tokens_of(line):
    return tuple(
        "<*>" if re.search("[0-9@]|://", token) else token
        for token in re.findall(r"(?a)\S+", line)
    )


def generate_pages():
    for doc_id in range(40):
        author, section = random_text(doc_id, 2).split()
        lines = [
            f"This was posted by {author} on 2024-03-{doc_id} in the {section} section of our site",
            f"It is said {random_text(100 + doc_id, 9)}",
            "",
            "All rights\treserved. \r" if doc_id % 2 else "All rights reserved.",
            (
                f"Read more at https://example.com/{author}"
                if doc_id < 5
                else "Only four have this" * (doc_id < 9)
            ),
        ]
        yield doc_id, "\n".join(lines)


def test_replaces_variable_fields_with_wildcards(spark):
    byline = "This was posted by <*> on <*> in the <*> section of our site"
    templates_df = find_recurring_templates(make_corpus(spark, list(generate_pages())))
    assert_rows(
        templates_df,
        [(byline, 40), ("All rights reserved.", 40), ("Read more at <*>", 5)],
    )


def test_handles_edge_case_rows_without_broadcasts(spark):
    long_text = "\n".join(
        random_text(i, 6) if i % 3 else "All rights reserved." for i in range(20_000)
    )
    rows = [
        *generate_pages(),
        (50, None),
        (51, ""),
        (None, "All rights reserved."),
        (53, long_text),
        (54, "A refrain\n" * 9),
    ]
    rows += [(55, "A document with many copies\nthat is no boilerplate")] * 30
    expected = list(reference_remove_templates(rows))
    assert (
        expected[0][1] == f"It is said {random_text(100, 9)}\n" and expected[-1][3] == 0
    )
    with without_broadcasts(spark), recorded(spark) as recording:
        assert_rows(dedup_lines(make_corpus(spark, rows)), expected)
    assert_scalable_plans(recording.plans)


def test_empty_input_returns_no_rows(spark):
    assert_rows(dedup_lines(make_corpus(spark, [])), [])


def test_matches_reference_on_sample_data(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows_as_dicts(sample_dir("sf0.01"), "documents")
    ]
    assert_rows(
        queries.boilerplate_removal(spark, sample_dir("sf0.01")),
        reference_remove_templates(rows),
    )
