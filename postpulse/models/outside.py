"""Scoring with an external model: a local Python callable or a hosted service."""

import json
import threading
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.schemas import CLASSES, PREDICTION

# Takes one text and returns ``label``, ``score`` and ``raw_scores``, or raises.
Model = Callable[[str], Mapping]

_PREDICTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "score": pa.float64(),
        "raw_scores": pa.struct({name: pa.float64() for name in CLASSES}),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class HttpModelClient:
    """HTTP client for a hosted model. Sends one POST of ``{"text": ...}`` per call, without retries.

    ``timeout_sec`` is a deadline for the whole call, since a socket timeout resets with every byte received.
    """

    url: str
    timeout_sec: float = 10
    send: Callable = urllib.request.urlopen

    def __post_init__(self) -> None:
        if not (self.url or "").startswith(("http://", "https://")):
            raise ValueError("The hosted model needs an http or https URL.")

    def __call__(self, text: str) -> Mapping:
        future = Future()
        threading.Thread(target=self._post, args=(text, future), daemon=True).start()
        if wait([future], self.timeout_sec).not_done:
            raise TimeoutError(f"no answer within {self.timeout_sec} seconds")
        return future.result()

    def _post(self, text: str, future: Future) -> None:
        deadline = time.monotonic() + self.timeout_sec
        buffer = bytearray()
        body = json.dumps({"text": text}).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        try:
            with self.send(request, timeout=self.timeout_sec) as response:
                while chunk := response.read1():
                    if time.monotonic() > deadline:
                        return
                    buffer += chunk
            future.set_result(json.loads(buffer))
        except Exception as exc:
            future.set_exception(exc)


@dataclass(frozen=True)
class ModelScorer:
    """Scores rows with any ``model``. A failed call is recorded in that row's ``error`` and affects no other row.

    Each task keeps up to ``concurrency`` calls in flight and deduplicates texts within a batch.
    Spark may run a task twice, so materialise the result before reusing it.
    """

    model: Model
    concurrency: int = 1

    def __call__(self, rows: DataFrame) -> DataFrame:
        @F.arrow_udf(PREDICTION)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with ThreadPoolExecutor(self.concurrency) as pool:
                map_fn = pool.map if self.concurrency > 1 else map
                for batch in batches:
                    encoded_texts = batch.dictionary_encode(null_encoding="encode")
                    predictions = list(
                        map_fn(self._ask, encoded_texts.dictionary.to_pylist())
                    )
                    yield pa.array(predictions, _PREDICTION_TYPE).take(
                        encoded_texts.indices
                    )

        return rows.withColumn(
            "emotion_prediction", predict.asNondeterministic()("text")
        )

    def _ask(self, text: str | None) -> dict:
        if text is None:
            return {"error": "there is no text to score"}
        try:
            response = self.model(text)
            if response.get("error") or not isinstance(response.get("label"), str):
                raise ValueError(response.get("error") or "the answer has no label")
            raw_scores = {name: float(response["raw_scores"][name]) for name in CLASSES}
            return {
                "label": _sanitize_utf8(response["label"]),
                "score": float(response["score"]),
                "raw_scores": raw_scores,
            }
        except Exception as exc:
            return {"error": _sanitize_utf8(f"{type(exc).__name__}: {exc}")}


def _sanitize_utf8(text: str) -> str:
    """Replace lone surrogates in external text, which would otherwise fail the whole Arrow batch."""
    return text.encode(errors="replace").decode()
