"""Render chats with typed content parts as training text, and read them back.

A message holds parts: text, image, audio or document. A visitor takes them in
order. Text is written with control strings escaped; every other part becomes a
numbered placeholder, with its reference recorded beside the text, and stands
for as many tokens as the model expands it to.

The template::

    <|user|>text of the user<|end|>
    <|assistant|>text to learn<|end|>
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|end|>\n"
PATCH = 14  # pixels to a side of an image token
AUDIO_TOKENS = 25  # to a second
PAGE_TOKENS = 600  # to a page of a document

PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED = (
    "conv_id long, n_turns long, formatted string, loss_spans array<struct<start:bigint,stop:bigint>>, "
    "attachments array<struct<place:int,type:string,uri:string,tokens:bigint>>, extra_tokens long"
)
_MARK = re.compile(r"<\|(.*?)\|>", re.DOTALL)


def escape(text: str) -> str:
    """Break up anything that opens a control mark. ``unescape`` undoes it exactly."""
    return text.replace("<\\", "<\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"<\\([\\|])", r"<\1", text)


@dataclass
class Renderer:
    """Visits messages and their parts, and gathers the text, the spans to learn and the attachments.

    Text parts that follow one another are escaped as one string, so that no
    control mark can be put together from several of them.
    """

    pieces: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def message(self, role: str | None, parts: Iterable[dict]) -> None:
        self.write(f"{OPEN}{escape_role(role or '')}{CLOSE}")
        start = self.length
        for part in parts:
            getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_unknown)(part)
        self.write_text()
        if role == "assistant":
            self.loss.append((start, self.length))
        self.write(END)

    def visit_text(self, part: dict) -> None:
        self.text.append(part.get("text") or "")

    def write_text(self) -> None:
        self.write(escape("".join(self.text)))
        self.text.clear()

    def visit_image(self, part: dict) -> None:
        rows, columns = (-(-int(part.get(k) or PATCH) // PATCH) for k in ("height", "width"))
        self.attach(part, max(1, rows) * max(1, columns))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, max(1, round((part.get("seconds") or 0) * AUDIO_TOKENS)))

    def visit_document(self, part: dict) -> None:
        self.attach(part, max(1, part.get("pages") or 1) * PAGE_TOKENS)

    def visit_unknown(self, part: dict) -> None:
        self.attach(part, 1)

    def attach(self, part: dict, tokens: int) -> None:
        self.write_text()
        place = len(self.attachments)
        kind = escape_role(str(part["type"]))
        self.attachments.append({"place": place, "type": part["type"], "uri": part.get("uri"), "tokens": tokens})
        self.write(f"{OPEN}{kind}:{place}{CLOSE}")


def escape_role(name: str) -> str:
    """Names inside marks: the closing sign and the escape sign itself are coded."""
    return name.replace("%", "%25").replace("|", "%7C")


def unescape_role(name: str) -> str:
    return name.replace("%7C", "|").replace("%25", "%")


def plain_text(body: str) -> str:
    """The text of a rendered message, without its placeholders."""
    return "".join(unescape(stretch) for stretch in _MARK.split(body)[::2])


def read_turns(formatted: str) -> list[tuple[str, str, list[int]]]:
    """The turns of a rendered chat: role, text and the places of its attachments."""
    turns, at = [], 0
    while at < len(formatted):
        mark = _MARK.match(formatted, at)
        stop = formatted.index(END, mark.end())
        body = formatted[mark.end() : stop]
        places = [int(m[1].rpartition(":")[2]) for m in _MARK.finditer(body)]
        turns.append((unescape_role(mark[1]), plain_text(body), places))
        at = stop + len(END)
    return turns


def _render(chats: pd.Series, ids: pd.Series) -> pd.DataFrame:
    rows = []
    for conv_id, turns in zip(ids, chats, strict=True):
        out = Renderer()
        for turn in turns:
            out.message(turn["role"], turn["parts"])
        rows.append({
            "conv_id": conv_id, "n_turns": len(turns), "formatted": "".join(out.pieces),
            "loss_spans": [{"start": a, "stop": b} for a, b in out.loss], "attachments": out.attachments,
            "extra_tokens": sum(a["tokens"] for a in out.attachments),
        })
    return pd.DataFrame(rows, columns=[c.split()[0] for c in re.split(r", (?=\w+ )", FORMATTED)])


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, loss_spans, attachments and extra_tokens.

    ``messages`` has conv_id, turn, role and either parts (an array of ``PART``)
    or, if that column is missing or null, text as the only part. Turns go by
    number, null first; rows with equal numbers go by role, then content, and
    repeated rows stay. A null role is an empty one, a null text or array has no
    content, and a part of an unknown type is kept as an attachment of one token.
    Rows without conv_id form one conversation. ``loss_spans`` are the contents
    of the assistant's turns, in characters of ``formatted``; ``extra_tokens``
    counts what the placeholders expand to. Other columns are ignored, and an
    empty table gives an empty result.
    """
    plain = F.array(F.struct(F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"), *[
        F.lit(None).cast(t).alias(c) for c, t in (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))
    ])) if "text" in messages.columns else F.array().cast(f"array<{PART}>")
    parts = F.coalesce(F.col("parts").cast(f"array<{PART}>"), plain) if "parts" in messages.columns else plain
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    chats = messages.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def render(batches):
        for batch in batches:
            yield _render(batch["turns"], batch["conv_id"])

    return chats.mapInPandas(render, FORMATTED)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read rendered chats back: digests of their turns and of the text to learn, and their lengths.

    Attachments don't count as text. Returns conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars and extra_tokens.
    """
    import hashlib

    def digest(batches):
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                turns = read_turns(row.formatted)
                learned = "".join(plain_text(row.formatted[s["start"] : s["stop"]]) for s in row.loss_spans)
                told = "".join(f"{role}\n{text}\n" for role, text, _ in turns)
                rows.append((
                    row.conv_id, len(turns), hashlib.sha256(told.encode("utf-8", "surrogatepass")).hexdigest(), len(learned),
                    hashlib.sha256(learned.encode("utf-8", "surrogatepass")).hexdigest(), len(row.formatted), row.extra_tokens,
                ))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "extra_tokens"])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, extra_tokens long"
    return formatted.mapInPandas(digest, schema)
