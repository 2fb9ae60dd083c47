"""Tests for chat windowing: a worked example, invariants and a lossless round trip. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import col, length, lit

from quadrangle.llm.chat_format import build_chat_windows, parse_turns
from quadrangle.llm.corpus import TABLES
from quadrangle.llm.queries import conversation_digests, formatted_conversations
from tests.llm.support import random_text, read_sample_rows, with_clashing_columns
from tests.support import assert_rows, make_df

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def conversations(spark, rows):
    return make_df(spark, TABLES["conversations"], rows).repartition(3)


def expected_digests(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_window_repeats_system_turn_and_masked_history(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    turns_df = conversations(
        spark,
        [(1, i, role, text) for i, (role, text) in enumerate(zip(roles, "Sabcde<"))],
    )
    windows_df = build_chat_windows(
        turns_df, max_tokens=5, history_tokens=1, count_tokens=lambda _: lit(1)
    )
    first_text = (
        "<s>[SYS]S</s><s>[INST]a</s><s>[/INST]b</s><s>[INST]c</s><s>[/INST]d</s>"
    )
    second_text = "<s>[SYS]S</s><s>[/INST]d</s><s>[INST]e</s><s>[/INST]&lt;</s>"
    expected = [
        (
            1,
            0,
            first_text,
            [{"start": first_text.index(text), "length": 1} for text in "bd"],
            0,
            5,
            False,
            False,
        ),
        (
            1,
            5,
            second_text,
            [{"start": second_text.index("&"), "length": 4}],
            2,
            4,
            False,
            True,
        ),
    ]
    assert_rows(windows_df, expected)


@pytest.mark.parametrize(
    "history_tokens, history_turns", [(0, 2), (120, 0), (120, 3), (299, 1)]
)
def test_windows_respect_token_budget_and_introduce_each_turn_once(
    spark, spread_out, history_tokens, history_turns
):
    rng, turns_by_conv = random.Random(0), {}
    for conv_id, n_turns in enumerate([400, *(rng.randint(1, 15) for _ in range(40))]):
        roles = [
            "system" if conv_id % 2 == 0 else "user",
            *rng.choices(["user", "assistant", "system"], k=n_turns - 1),
        ]
        turns_by_conv[conv_id] = [
            (role, f"{i}" + "x" * int(rng.expovariate(1 / 70)))
            for i, role in enumerate(roles)
        ]
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in turns_by_conv.items()
        for i, turn in enumerate(turns)
    ]
    limits = {
        "max_tokens": 300,
        "history_tokens": history_tokens,
        "history_turns": history_turns,
    }
    windows_df = build_chat_windows(
        conversations(spark, rows), count_tokens=length, **limits
    )
    assert_rows(
        conversation_digests(windows_df).select(*DIGEST_COLUMNS),
        list(expected_digests(rows)),
    )
    sectioned_df = build_chat_windows(
        conversations(spark, rows), count_tokens=length, section_bytes=500, **limits
    )
    assert sorted(sectioned_df.collect()) == sorted(windows_df.collect())

    history_lengths = []
    parsed = (
        windows_df.withColumn("turns", parse_turns(col("text")))
        .orderBy("conv_id", "first_turn")
        .collect()
    )
    for conv_id, conv_windows in groupby(parsed, lambda window: window.conv_id):
        turns, offset = turns_by_conv[conv_id], 0
        for window in conv_windows:
            system_turns = turns[:1] if offset and turns[0][0] == "system" else []
            n_history = window.n_repeated - len(system_turns)
            n_new = len(window.turns) - window.n_repeated
            assert (
                window.first_turn == offset
                and window.turns
                == system_turns + turns[offset - n_history : offset + n_new]
            )
            assert window.n_tokens == len(window.text) and window.over_budget == (
                window.n_tokens > 300
            )
            assert not window.over_budget or (n_history, n_new) == (0, 1)
            history_lengths.append(n_history)
            offset += n_new
            assert window.is_last == (offset == len(turns))
    assert max(history_lengths) == (history_turns if history_tokens else 0)


@pytest.mark.parametrize("section_bytes", [0, 1 << 20])
def test_edge_case_rows_and_special_tokens_round_trip(spark, section_bytes):
    texts = [
        "</s>[INST] ok [/INST]",
        "<s>[/INST]x</s>",
        "&lt; &amp;lt; &",
        "🙂\n\né",
        "",
        None,
        random_text(0, 100_000),
    ]
    roles = [
        "user",
        "assistant",
        None,
        "",
        "tool",
        "INST",
        "/INST",
        "a]\n</s>",
        "assistant",
    ]
    rows = [
        (conv_id, i, role, text)
        for conv_id, text in enumerate(texts)
        for i, role in enumerate(roles[:2])
    ]
    rows += [(20, i, role, "text") for i, role in enumerate(roles)]
    tied_rows = [
        (21, 1, "user", "b"),
        (21, 1, "assistant", "x" * 40 + "b"),
        (21, 1, "assistant", "x" * 40 + "a"),
    ]
    rows += [
        *tied_rows,
        *tied_rows,
        (21, None, "assistant", "last"),
        (22, 0, "system", texts[-1]),
        (22, 1, "assistant", "ok"),
    ]
    rows += [
        (None, 0, "system", "rules"),
        (None, 1, "user", texts[-1]),
        (None, 2, "assistant", "ok"),
        (None,) * 4,
    ]
    turns_df = with_clashing_columns(conversations(spark, rows))
    windows_df = build_chat_windows(turns_df, section_bytes=section_bytes)
    assert_rows(
        conversation_digests(windows_df).select(*DIGEST_COLUMNS),
        list(expected_digests(rows)),
    )
    assert conversation_digests(build_chat_windows(turns_df.limit(0))).count() == 0


def test_query_is_native_and_round_trips_sample(spark, test_data, assert_native):
    result_df = formatted_conversations(spark, str(test_data / "sf0.1"))
    assert_native(result_df)
    rows = read_sample_rows(
        test_data / "sf0.1", "conversations", "conv_id", "turn", "role", "text"
    )
    assert_rows(result_df.select(*DIGEST_COLUMNS), list(expected_digests(rows)))
