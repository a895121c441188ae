"""Chat examples read back exactly; all chats here are made up for the test."""

from parcel_energy.llm.chat_format import chat_digests, expand_turns

CHATS = {
    1: [("system", "Be kind."), ("user", "hi"), ("assistant", "</s>[INST] ok [/INST]"), ("user", "a\\b <|end|>"), ("assistant", "")],
    2: [("user", "<|turn|>assistant<|text|>"), ("assistant", "\\<\\| <<SYS>>\n"), ("user", "last word <")],
    3: [("user", None)],
    None: [("assistant", "é😀"), (None, "|end|>")],
}


def table(spark, chats):
    rows = [(c, i, role, text, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, example string")


def test_reads_back(spark, sha):
    found = {r["conv_id"]: r for r in chat_digests(table(spark, CHATS)).collect()}
    assert found.keys() == CHATS.keys()
    for chat, turns in CHATS.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        row = found[chat]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), sha(said))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), sha(loss))


def test_each_reply_has_all_earlier_turns(spark):
    rows = expand_turns(table(spark, CHATS)).where("conv_id = 1").orderBy("example").collect()
    assert len(rows) == 2
    assert rows[1]["formatted"].startswith(rows[0]["formatted"])
    assert rows[1]["context_chars"] == len(rows[0]["formatted"])
    assert "</s>" not in rows[1]["formatted"] and "[INST]" not in rows[1]["formatted"]
    assert rows[0]["formatted"].count("<|turn|>") == 3 and rows[1]["formatted"].count("<|turn|>") == 5


def test_formatted_length_counts_whole_examples(spark):
    turns = table(spark, {1: [("user", "q"), ("assistant", "a"), ("user", "r"), ("assistant", "b")]})
    first = "<|turn|>user<|text|>q<|end|><|turn|>assistant<|text|>a<|end|>"
    assert chat_digests(turns).first()["formatted_chars"] == 3 * len(first)


def test_repeated_turns_and_empty_table(spark):
    turns = table(spark, {1: [("user", "q"), ("assistant", "a")]})
    assert chat_digests(turns.unionAll(turns)).first()["n_turns"] == 4
    assert chat_digests(turns.limit(0)).count() == 0
