"""Tests for masking direct identifiers and quasi-identifiers. All addresses, numbers and names are fictitious."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from tests.llm.corpus import (
    count_row_values,
    documents,
    make_edge_case_documents,
    make_prose,
    with_conflicting_columns,
)
from tripmart.llm.identifiers import (
    DETECTORS,
    NUMBER_PREFILTER_PATTERN,
    find_identifiers,
)
from tripmart.llm.sanitising import SanitisationPolicy, sanitise


def detect_identifiers(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end]) for span, _ in find_identifiers(text)
    ]


def test_detects_and_validates_each_identifier_type():
    assert detect_identifiers("é a.b+c@mail.example.org. x@y") == [
        ("email", "a.b+c@mail.example.org")
    ]
    assert detect_identifiers("10.0.0.255 1.2.3.256 999.1.2.3.4 0001.2.3.4") == [
        ("ip", "10.0.0.255"),
        ("ip", "0001.2.3.4"),
    ]
    assert detect_identifiers(
        "4111-1111 1111 1111, 4111111111111112, 7 4111111111111111"
    ) == [("card", "4111-1111 1111 1111")]
    assert detect_identifiers("+1 (555) 010-0199. +1 555 0100") == [
        ("phone", "+1 (555) 010-0199")
    ]
    assert detect_identifiers("1.2.3.4@a.bc") == [
        ("email", "1.2.3.4@a.bc"),
        ("ip", "1.2.3.4"),
    ]
    assert detect_identifiers("x" * 300_000 + "@ " + "7" * 300_000 + ".1.1.1") == []


def test_regex_optimisations_preserve_matches():
    rng = random.Random(1)
    for _ in range(6000):
        text = "".join(
            rng.choices([*"a_@@...-+ (", "1", "25", "0.1", "5550100", "a@b.c"], k=14)
        )
        for detector in DETECTORS:
            reference_matches = re.finditer(
                detector.pattern.pattern.replace("(*SKIP)", ""), text
            )
            assert [match.span() for match in detector.pattern.finditer(text)] == [
                match.span() for match in reference_matches
            ]
        assert (
            not find_identifiers(text)
            or "@" in text
            or re.search(NUMBER_PREFILTER_PATTERN, text)
        )


def test_masks_terms_according_to_disclosure_risk(spark):
    rows = [(n, f"{make_prose(n, 30)} clinic Quill") for n in range(300)]
    rows += [
        (n, f"Señor Zorblat, Vexmoor clinic{'!' * n} Z@example.org; ask zorblat")
        for n in range(300, 306)
    ]
    rows += [(306, "Vexmoor again"), (307, "Loner once at 10.1.2.3 4111111111111111")]
    rows += [(n, "Copied text of +1 555 010 0199") for n in range(310, 315)]
    default_policy_texts, texts = (
        dict(
            sanitise(documents(spark, rows), policy).select("doc_id", "text").collect()
        )
        for policy in (SanitisationPolicy(), SanitisationPolicy(min_texts=2))
    )
    # The IP's last digit breaks the card checksum, so the card is caught as a rare term or after the IP is masked.
    assert default_policy_texts[307] == "[REMOVED] [REMOVED] [REMOVED] [IP] [REMOVED]"
    assert all(default_policy_texts[n] == texts[n] for n in range(307))
    assert (
        texts[300]
        == f"[REMOVED] [REMOVED], [NAME] clinic{'!' * 300} [EMAIL]; [REMOVED] [REMOVED]"
    )
    assert (texts[307], texts[310]) == (
        "Loner once at [IP] [CARD]",
        "Copied text of [PHONE]",
    )
    assert (
        all(texts[n] == text for n, text in rows[:300])
        and texts[306] == "Vexmoor again"
    )
    masked_names_df = sanitise(
        documents(spark, rows[:2]), SanitisationPolicy(protected_names=["clinic quill"])
    )
    assert {row.text for row in masked_names_df.collect()} == {
        f"{make_prose(n, 30)} [NAME]" for n in range(2)
    }


def test_masks_terms_regardless_of_distance_from_identifier(spark):
    filler = "and so on " * 40
    rows = [(n, f"{filler}{make_prose(n, 10)}") for n in range(100)]
    rows += [(100, f"Zorblat {filler}z@example.org")]
    rows += [
        (101, f"Vexmoor v@example.org {filler}"),
        (102, f"v@example.org {filler}Vexmoor"),
    ]
    rows += [
        (103, f"Quill {filler}quill@example.org"),
        (104, f"{filler}quill@example.org"),
    ]
    texts = dict(sanitise(documents(spark, rows)).select("doc_id", "text").collect())
    assert texts[100] == texts[103] == f"[REMOVED] {filler}[EMAIL]"
    assert (texts[101], texts[102]) == (
        f"[REMOVED] [EMAIL] {filler}",
        f"[EMAIL] {filler}[REMOVED]",
    )


def test_masks_every_name_in_large_contact_list(spark):
    names, emails = (
        " ".join(template.format(n) for n in range(20_000))
        for template in ("Name{}", "p{}@example.org")
    )
    rows = [(n, make_prose(n, 10)) for n in range(100)] + [(100, f"{names} {emails}")]
    masked = sanitise(documents(spark, rows)).filter("doc_id = 100").first().text
    assert Counter(masked.split()) == {"[REMOVED]": 20_000, "[EMAIL]": 20_000}


def test_duplicate_texts_do_not_affect_spans(spark):
    unique_texts = [make_prose(n, 10) for n in range(100)] + [
        "Zorblat of z@example.org"
    ]
    duplicated_texts = unique_texts + unique_texts[-1:] * 49
    unique_result, duplicated_result = (
        sanitise(documents(spark, enumerate(texts)))
        .filter("doc_id >= 100")
        .select("text", "spans")
        .collect()
        for texts in (unique_texts, duplicated_texts)
    )
    assert unique_result[0].text == "[REMOVED] of [EMAIL]"
    assert duplicated_result == unique_result * 50


def test_spans_match_reference_implementation(spark, as_if_large):
    rng = random.Random(2)
    policy = SanitisationPolicy(
        generalise_at=0.6, remove_at=0.9, min_texts=2, min_evidence_bits=7.5
    )
    texts = []
    for _ in range(250):
        words = [
            f"{rng.choice('wWé')}{int(rng.paretovariate(0.5))}x" for _ in range(12)
        ]
        for person in rng.sample(range(12), rng.choice([0, 0, 1, 2])):
            words.insert(position := rng.randint(0, 12), f"p{person}@example.org")
            words.insert(position + rng.randint(0, person), f"Pet{person}")
        texts.append(rng.choice([" ", ", "]).join(words))
    texts += texts[:20]

    tokens_per_doc = [
        [(m[0].lower(), *m.span()) for m in re.finditer(r"[^ ,]+", text)]
        for text in texts
    ]
    doc_freq = Counter()
    texts_by_pair = defaultdict(set)
    pairs_per_doc = []
    for text, tokens in zip(texts, tokens_per_doc):
        terms = {word for word, *_ in tokens}
        pairs = {
            (entity, term)
            for entity in terms
            for term in terms
            if "@" in entity and "@" not in term
        }
        if text not in texts[: len(pairs_per_doc)]:
            doc_freq.update(pairs | terms)
        pairs_per_doc.append(pairs)
        for pair in pairs:
            texts_by_pair[pair].add(text)

    def compute_disclosure_risk(entity: str, term: str) -> float:
        pmi = math.log2(
            len(set(texts))
            * doc_freq[entity, term]
            / (doc_freq[entity] * doc_freq[term])
        )
        support = len(texts_by_pair[entity, term])
        has_enough_evidence = support > 1 and support * pmi >= 7.5
        return (
            pmi / math.log2(len(set(texts)) / doc_freq[entity])
            if has_enough_evidence
            else 0
        )

    def classify_token(word: str, pairs: set) -> str | None:
        risk = max(
            (compute_disclosure_risk(*pair) for pair in pairs if pair[1] == word),
            default=0,
        )
        return (
            "email"
            if "@" in word
            else "removed" if risk >= 0.9 else "generalised" if risk >= 0.6 else None
        )

    expected = [
        [
            (classify_token(word, pairs), *offsets)
            for word, *offsets in tokens
            if classify_token(word, pairs)
        ]
        for tokens, pairs in zip(tokens_per_doc, pairs_per_doc)
    ]
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "removed",
        "generalised",
    }
    actual = (
        sanitise(documents(spark, enumerate(texts)), policy).orderBy("doc_id").collect()
    )
    assert [[tuple(span) for span in row.spans] for row in actual] == expected


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    rows = make_edge_case_documents() + [(1, "@"), (None, "a@b.cd"), (None, "a@b.cd")]
    result_df = sanitise(with_conflicting_columns(documents(spark, rows)))
    expected = Counter(
        (doc_id, text and text.replace("a@b.cd", "[EMAIL]"), "mine")
        for doc_id, text in rows
    )
    assert count_row_values(result_df, "doc_id", "text", "row") == expected
    assert sanitise(documents(spark, [])).isEmpty()
