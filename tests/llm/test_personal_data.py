"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc

from flightmart.llm import queries
from flightmart.llm.deobfuscation import PII_PREFILTER_PATTERN, NormalizedText
from flightmart.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.corpus import collect_by_id, documents, read_sample_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OBFUSCATED_PII_CASES = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann dot lee at mail dot example dot com"),
    ("email", "ann(AT)example.org"),
    ("email", "ann @ example . org"),
    ("email", "аnn@еxаmplе.оrg"),
    ("email", "ａｎｎ＠example．o​rg"),
    ("email", "&#97;nn&#x40;example&#46;or&#103;"),
    ("email", "ann&commat;example&period;org"),
    ("email", "ann%40example.org"),
    ("email", "ann_at_example_dot_org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "10 dot zero dot zero dot one"),
    ("card", "４１１１ 1111 ١١١١ 1111"),
    ("card", "four one one one 1111–1111–1111"),
    ("phone", "plus one five five five five five five zero one nine nine"),
    ("card", "four triple one double one double one 1111 1111"),
    ("phone", "plus one triple five triple five oh one double nine"),
    ("phone", "%2B1%20555%20555%200199"),
    ("phone", "+49 drei null 555 dash 0199"),
    *(
        ("email", f"ann at example dot {country}")
        for country in "ca it nl ru jp in za".split()
    ),
    ("email", "ann_at_example_dot_ch"),
    ("email", "ann at example [dot] ac [dot] nz"),
    ("phone", "plus 1 555 555 0199"),
    ("phone", "plus 15555550199"),
    ("phone", "+one 555 555 0199"),
    ("phone", "+1 555 five 55 0199"),
    ("card", "four 111 1111 1111 1111"),
    ("card", "4111 1111 1111 111 one"),
    ("ip", "192 dot 0 dot two dot 17"),
]


def find_reference_spans(text):
    def is_valid(kind, match):
        digits = [int(character) for character in match if character.isdigit()]
        luhn = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_unobfuscated_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"..@@ -+()_a1😀",
        "b.c",
        "25",
        "256",
        "007",
        "1.2.",
        "4111111111111111",
        "+1 555 555",
        " one",
        " dot ",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(4000)),
    ]
    actual = collect_by_id(find_personal_data(documents(spark, texts)), "personal_data")
    unobfuscated_spans = [
        [tuple(span)[:3] for span in actual[i] if not span.disguised]
        for i in range(len(texts))
    ]
    assert unobfuscated_spans == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in unobfuscated_spans for span in spans} == set(PATTERNS)


def test_obfuscated_spans_map_to_original_offsets(spark):
    prefix = "😀 Ｓee​ two [dot] things: "
    docs_df = documents(
        spark, [f"{prefix}{text}, thanks" for _, text in OBFUSCATED_PII_CASES]
    )
    actual = collect_by_id(find_personal_data(docs_df), "personal_data")
    for i, (kind, text) in enumerate(OBFUSCATED_PII_CASES):
        assert [tuple(span) for span in actual[i]] == [
            (kind, len(prefix), len(prefix + text), True)
        ], text


def test_no_false_positives_in_ordinary_or_very_long_texts(spark):
    texts = [
        "Look at example.com or at polka dot dresses, one at a time, for two plus two days.",
        "Это обычный текст, avec un 4111111111111110.",
        "Oh, a double one is 20%20 off &#9999999; when created_at_time is set.",
        "a" * 1_000_000 + " @",
        "1" * 1_000_000 + ".1.1.1",
    ]
    assert collect_by_id(
        find_personal_data(documents(spark, texts)), "personal_data"
    ) == dict.fromkeys(range(5), [])


def test_prose_next_to_dot_or_complete_number_is_not_redacted(spark):
    prose = [
        "Look at the dot in the middle.",
        "We met at noon . It rained.",
        "It is 12 plus 30, or two 21s.",
    ]
    redacted_df = redact_personal_data(
        documents(spark, [*prose, "４１１１ 1111 1111 1111 two days ago"])
    )
    assert [row.text for row in redacted_df.collect()] == [
        *prose,
        "<CARD> two days ago",
    ]


def test_prefilter_matches_every_character_changed_by_normalization():
    characters = [
        chr(codepoint)
        for codepoint in range(0x80, 0xD800)
        if NormalizedText(chr(codepoint)).changed
    ]
    assert pc.all(
        pc.match_substring_regex(pa.array(characters), PII_PREFILTER_PATTERN)
    ).as_py()


def test_prefilter_matches_every_obfuscated_case():
    assert pc.all(
        pc.match_substring_regex(
            pa.array([text for _, text in OBFUSCATED_PII_CASES]), PII_PREFILTER_PATTERN
        )
    ).as_py()


def test_redaction_changes_only_pii_spans(spark):
    texts = [
        "Mail ann [at] example.org or 192.0.2.1.",
        "+1.555.55.50.199 overlaps",
        "clean",
        "",
        None,
        None,
    ]
    docs_df = documents(spark, texts, [0, 1, 2, 3, None, None])
    redacted_df = redact_personal_data(docs_df)
    assert [row.text for row in redacted_df.collect()] == [
        "Mail <EMAIL> or <IP>.",
        "<PHONE> overlaps",
        *texts[2:],
    ]
    assert (
        redacted_df.drop("text").collect() == docs_df.drop("text").collect()
        and redacted_df.columns == docs_df.columns
    )
    empty_df = documents(spark, [])
    assert (
        redact_personal_data(empty_df).collect()
        == find_personal_data(empty_df).collect()
        == []
    )


def test_sample_corpus_matches_reference_patterns(spark, sample_dir):
    def compute_expected_row(text):
        spans = find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(serialized.count(kind) for kind in PATTERNS),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    actual = collect_by_id(
        queries.personal_data(spark, sample_dir),
        *(f"n_{kind}" for kind in PATTERNS),
        "base_sha256",
        "spans",
    )
    assert actual == {
        doc_id: compute_expected_row(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
