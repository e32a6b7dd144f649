"""Token ids of whole tables of texts, with any codec that works word by word.

A codec offers ``words`` (cuts the bytes of a text into strings that encode on
their own), ``encode_word`` (the ids of one), ``bytes_of`` (the bytes that each
id stands for) and ``lead`` (bytes that encoding puts before every text).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from vigilmap.llm.text_arrays import text_bytes

CACHED_WORDS = 800_000
CACHED_LENGTH = 200  # longer words hardly come again
KINDS = {"ids": "array<int>", "decoded": "string", "n_tokens": "long", "ids_sha256": "string",
         "decoded_sha256": "string"}
ARROW_KINDS = {"ids": pa.list_(pa.int32()), "n_tokens": pa.int64()}


def coded_texts(docs: DataFrame, make_codec: Callable[[], Any], keep: tuple[str, ...],
                outputs: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns of every row with what ``outputs`` names: ``ids``
    (array of the text's token ids), ``decoded`` (the text got back from them),
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256``.

    Null and empty texts have no ids and decode to the empty text.  Repeated
    rows each get their result; other columns of ``docs`` are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, known = make_codec(), {}

        def coded(word: str) -> tuple[list[int], str, bytes]:
            ids = codec.encode_word(word)
            found = ids, ",".join(map(str, ids)), b"".join(map(codec.bytes_of.__getitem__, ids))
            if len(word) <= CACHED_LENGTH:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                known[word] = found
            return found

        for batch in batches:
            results: dict[str, list] = {name: [] for name in outputs}
            for text in batch.column(len(keep)):
                parts = [known.get(w) or coded(w) for w in codec.words(text.as_buffer().to_pybytes())]
                decoded = b"".join([p[2] for p in parts]).removeprefix(codec.lead).decode("utf-8", "replace")
                makers = {"ids": lambda: [i for p in parts for i in p[0]],
                          "decoded": lambda: decoded,
                          "n_tokens": lambda: sum([len(p[0]) for p in parts]),
                          "ids_sha256": lambda: hashlib.sha256(",".join([p[1] for p in parts]).encode()).hexdigest(),
                          "decoded_sha256": lambda: hashlib.sha256(decoded.encode()).hexdigest()}
                for name in outputs:
                    results[name].append(makers[name]())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *(pa.array(v, ARROW_KINDS.get(k, pa.string())) for k, v in results.items())],
                [*keep, *outputs])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    schema += [f"{name} {KINDS[name]}" for name in outputs]
    return docs.select(*keep, text_bytes().alias("_text")).mapInArrow(run, ", ".join(schema))
