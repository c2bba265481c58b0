"""Perspective rotation against a direct rendering; the chat turns are made up for the tests."""

from cellflow.llm import perspectives
from cellflow.llm.perspectives import rotate_perspectives

TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "ann", "Hi all"), (1, 2, "bob", "Hello"), (1, 3, "ann", None), (1, 4, None, "?"), (1, 4, None, "?"),
    (2, None, "bob", "first"), (2, 0, "bob", ""), (3, 0, "system", "alone"), (None, 0, "ann", "lost"),
] + [(4, i, ("ann", "bob")[i % 2], f"turn {i} " + "é" * (i % 5)) for i in range(40)]


def _render(turns, participant):
    text, spans = "", []
    for _, _, speaker, body in turns:
        speaker, role = speaker or "unknown", None
        role = "assistant" if speaker == participant else "system" if speaker == "system" else f"user name={speaker}"
        text += f"<|im_start|>{role}\n"
        start = len(text)
        text += f"{body or ''}<|im_end|>\n"
        if speaker == participant:
            spans.append(text[start:])
            spans[-1] = text[start:len(text)]
    return text, spans


def test_parts_join_to_the_whole_dialogue(spark, monkeypatch):
    monkeypatch.setattr(perspectives, "PART", 7)
    rows = rotate_perspectives(spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn int, speaker string, text string, part int")).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r.part):
        text, spans, n = got.get((r.conv_id, r.participant), ("", [], 0))
        got[r.conv_id, r.participant] = text + r.text, spans + [r.text[s.start : s.end] for s in r.loss_spans], n + r.n_turns
        assert r.n_turns <= 7
    want = {}
    for conv in (1, 2, 4):
        turns = sorted({t for t in TURNS if t[0] == conv}, key=lambda t: (t[1] is not None, t[1] or 0))
        for participant in {t[2] or "unknown" for t in turns} - {"system"}:
            want[conv, participant] = (*_render(turns, participant), len(turns))
    assert got == want


def test_empty_table(spark):
    assert rotate_perspectives(spark.createDataFrame([], "conv_id long, turn int, speaker string, text string")).count() == 0
