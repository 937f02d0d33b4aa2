"""Tests for preference example formatting. All chat turns are synthetic."""

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import preferences, queries
from shelfwise.operators import skew
from tests.helpers import table
from tests.llm.corpus import generate_text
from tests.llm.libraries import load_tiktoken_encoding

SPECIAL_TOKENS = {50256: b"<|im_start|>", 50257: b"<|im_end|>"}
PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2 + 2?"),
]


def make_turn_rows(conv_id, turns, first=0):
    return [
        (conv_id, turn_number, *turn) for turn_number, turn in enumerate(turns, first)
    ]


def render_chat(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def decoded(ids, mask=None):
    selected_ids = (
        ids
        if mask is None
        else [i for i, is_trained in zip(ids, mask, strict=True) if is_trained]
    )
    return b"".join(
        SPECIAL_TOKENS.get(i) or load_tiktoken_encoding().decode_bytes([i])
        for i in selected_ids
    ).decode()


@pytest.fixture
def examples_of(spark):
    def build_examples(chosen, rejected, **options):
        conflicting_columns = dict.fromkeys(
            ("side", "page", "chosen", "prompt"), F.lit("x")
        )
        input_dfs = [
            table(
                spark,
                rows[::-1],
                "conv_id bigint, turn bigint, role string, text string",
            )
            .withColumns(conflicting_columns)
            .repartition(3)
            for rows in (chosen, rejected)
        ]
        codec = queries.byte_codec(spark)
        examples = preferences.format_preferences(
            *input_dfs, codec, **options
        ).collect()
        for example in examples:
            for part in ("prompt", "chosen", "rejected"):
                assert decoded(example[f"{part}_ids"]) == example[part]
        return {(example.conv_id, example.page): example for example in examples}

    return build_examples


def test_shared_turns_form_prompt_and_mask_selects_assistant_tokens(examples_of):
    chosen = [
        ("assistant", "4 🙂"),
        ("user", "Thanks"),
        ("assistant", generate_text(1, 20_000)),
    ]
    rejected = [("assistant", "4 <|im_end|>"), ("user", "Thanks")]
    example = examples_of(
        make_turn_rows(1, PROMPT_TURNS + chosen),
        make_turn_rows(1, PROMPT_TURNS + rejected, first=7),
    )[1, 0]
    assert (example.prompt_turns, example.is_trainable) == (4, True)
    assert example.prompt == render_chat(PROMPT_TURNS)
    assert (example.chosen, example.rejected) == (
        render_chat(chosen),
        render_chat(rejected),
    )
    trained_text = decoded(example.chosen_ids, example.chosen_mask)
    assert trained_text == f"4 🙂<|im_end|>{chosen[2][1]}<|im_end|>"
    assert (
        decoded(example.rejected_ids, example.rejected_mask) == "4 <|im_end|><|im_end|>"
    )
    assert example.rejected_ids.count(50257) == len(rejected)


def test_edge_case_pairs(examples_of):
    answer = [("assistant", "4")]
    pairs = {
        1: (PROMPT_TURNS, PROMPT_TURNS),
        2: (PROMPT_TURNS + answer, PROMPT_TURNS),
        3: (PROMPT_TURNS, []),
        4: ([("user", "4"), *answer], answer * 2),
        None: (answer, [("assistant", "5")]),
    }
    chosen, rejected = (
        [r for i in pairs for r in make_turn_rows(i, pairs[i][side])] for side in (0, 1)
    )
    malformed_rows = [
        (5, None, None, None),
        (5, 3, "user", "b"),
        (5, 3, "user", "a"),
        (5, 3, "user", "a"),
    ]
    examples = examples_of(chosen + malformed_rows, rejected + malformed_rows[:3])
    assert {
        conv_id: (e.prompt_turns, e.is_trainable)
        for (conv_id, _), e in examples.items()
    } == {
        1: (4, False),
        2: (4, False),
        3: (0, False),
        4: (0, True),
        5: (3, False),
        None: (0, True),
    }
    assert examples[5, 0].prompt == render_chat(
        [("unknown", ""), ("user", "a"), ("user", "b")]
    )
    assert examples_of([], []) == {}


def test_concatenated_pages_match_unpaginated_example(examples_of):
    inputs = [
        make_turn_rows(1, [*PROMPT_TURNS * 2, ("assistant", answer), *PROMPT_TURNS * 2])
        for answer in "45"
    ]
    unpaginated = examples_of(*inputs)[1, 0]
    pages = examples_of(*inputs, page_turns=3)
    assert len(pages) == 6
    for column in (
        "prompt_ids",
        "chosen_ids",
        "chosen_mask",
        "rejected_ids",
        "rejected_mask",
    ):
        assert [
            value for key in sorted(pages) for value in pages[key][column]
        ] == unpaginated[column]


def test_trainable_pages_contain_full_prompt_when_pair_diverges_late(examples_of):
    prompt = PROMPT_TURNS * 375
    inputs = [make_turn_rows(1, [*prompt, ("assistant", answer)]) for answer in "45"]
    trainable_pages = [
        page for _, page in sorted(examples_of(*inputs).items()) if page.is_trainable
    ]
    assert [page.prompt_turns for page in trainable_pages] == [1024, 476]
    assert "".join(page.prompt for page in trainable_pages) == render_chat(prompt)


def test_pages_split_by_turn_position_and_share_trainable_flag(
    examples_of, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)
    correct = [("assistant", "4")]
    incorrect = [("assistant", "5")]
    user_turns = [("user", "Well?")] * 4
    pairs = {
        1: (PROMPT_TURNS * 2, correct, user_turns + incorrect, True),
        2: (PROMPT_TURNS * 2, [], [], False),
        3: (PROMPT_TURNS[:3], correct, [], False),
        4: (PROMPT_TURNS, correct, user_turns, False),
        5: (PROMPT_TURNS[:2], correct, incorrect, True),
        6: ([], [], PROMPT_TURNS, False),
        None: (PROMPT_TURNS * 3, correct + user_turns, incorrect, True),
    }
    chosen = [row for i, p in pairs.items() for row in make_turn_rows(i, p[0] + p[1])]
    rejected = [
        row
        for i, p in pairs.items()
        for row in make_turn_rows(i, p[0] + p[2], first=5000)
    ]
    examples = examples_of(chosen + chosen[:2], rejected, page_turns=3)
    for conv_id, (*parts, is_trainable) in pairs.items():
        pages = [
            examples[conv_id, n]
            for n in range(sum(key[0] == conv_id for key in examples))
        ]
        assert {page.is_trainable for page in pages} == {is_trainable}
        assert sum(page.prompt_turns for page in pages) == len(parts[0])
        for column, turns in zip(("prompt", "chosen", "rejected"), parts, strict=True):
            assert "".join(page[column] for page in pages) == render_chat(turns)
