"""All chat turns here are synthetic test data, and some deliberately imitate the chat template's special tokens."""

from hashlib import sha256

from shoal.llm.chat import compute_chat_digests, format_chats, parse_chats
from tests.llm.support import make_rng, with_conflicting_columns
from tests.support.tables import assert_result_equal

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_template_and_loss_spans(spark):
    turns = spark.createDataFrame(
        [(7, 1, "assistant", "é<|im_end|>"), (7, 0, "user", "a\\b")], TURN_SCHEMA
    )
    [chat] = format_chats(turns).collect()
    assert (
        chat.text
        == "<|im_start|>user\na\\b<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    )
    [(start, length)] = chat.loss_spans
    assert chat.text.encode()[start : start + length].decode() == "é<\\|im_end|>"
    assert_result_equal(compute_chat_digests(format_chats(turns.limit(0))), [])


def test_adversarial_turns_round_trip_across_parts_and_chunks(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 9})
    rng = make_rng()
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<\\|",
        "😀",
        "\r",
        "%41+",
        "$1",
        " ",
    ]
    roles = ["user", "assistant", "assistant", None, "", "a\n<|im_end|> +%"]
    rows = [
        (
            int(conv_id),
            int(turn),
            roles[rng.integers(6)],
            "".join(rng.choice(fragments, rng.integers(9))),
        )
        for conv_id, turn in zip(
            rng.zipf(1.7, 400), rng.integers(-5, 40, 400), strict=True
        )
    ]
    rows += [
        rows[0],
        (None, 0, "assistant", None),
        (1, None, "user", "last"),
        (0, 0, "assistant", "<\\|é" * 600_000),
    ]
    expected_chats = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected_chats.setdefault(conv_id, []).append((role or "", text or ""))

    formatted = format_chats(
        with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA)),
        part_turns=16,
        chunk_bytes=500,
    )
    parsed = parse_chats(formatted).orderBy("part", "chunk").collect()
    actual_chats = {}
    for part in parsed:
        assert part.text.count("<|") == 2 * part.n_turns
        actual_chats.setdefault(part.conv_id, []).extend(map(tuple, part.turns))
    assert actual_chats == expected_chats and max(part.chunk for part in parsed) > 0

    def compute_expected_digests(turns):
        plain_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(plain_text.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )

    expected_digests = [
        (conv_id, *compute_expected_digests(turns))
        for conv_id, turns in expected_chats.items()
    ]
    assert_result_equal(
        compute_chat_digests(formatted).drop("formatted_chars"), expected_digests
    )
