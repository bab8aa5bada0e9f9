"""Adapters for externally trained or hosted models."""

import json
import urllib.request
from dataclasses import dataclass, field

import numpy as np


class OnnxTokenModel:
    """A BERT-style encoder from ``model.onnx`` and ``tokenizer.json`` in a folder on every executor.

    Ship the folder with ``spark-submit --archives``. Needs ``onnxruntime`` and ``tokenizers``.
    """

    def __init__(self, model_dir: str, window: int = 512):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)
        self._tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._room = window - self._tokenizer.num_special_tokens_to_add(False)

    def windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text)
        ids = encoding.ids
        positions = [
            i for i, seq_id in enumerate(encoding.sequence_ids) if seq_id is not None
        ]
        if not positions:
            return []
        prefix = ids[: positions[0]]
        body = ids[positions[0] : positions[-1] + 1]
        suffix = ids[positions[-1] + 1 :]
        return [
            prefix + body[start : start + self._room] + suffix
            for start in range(0, len(body), self._room)
        ]

    def token_vectors(self, windows: list[list[int]]) -> list[np.ndarray]:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(lengths.max()) < lengths[:, None]
        ids = np.zeros(mask.shape, dtype=np.int64)
        ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        hidden_states = self._session.run(
            None, {arg.name: inputs[arg.name] for arg in self._session.get_inputs()}
        )[0]
        return [vectors[:length] for vectors, length in zip(hidden_states, lengths)]


@dataclass(frozen=True)
class ChatCompletionClient:
    """A text generation client for any server that implements the common ``/chat/completions`` HTTP API."""

    base_url: str
    model: str
    api_key: str | None = field(default=None, repr=False)
    timeout_seconds: float = 120.0

    def __call__(self, prompt: str, temperature: float) -> str:
        body = {
            "model": self.model,
            "temperature": temperature,
            "messages": [{"role": "user", "content": prompt}],
        }
        headers = {"Content-Type": "application/json"}
        if self.api_key:
            headers["Authorization"] = f"Bearer {self.api_key}"
        url = f"{self.base_url.rstrip('/')}/chat/completions"
        request = urllib.request.Request(url, json.dumps(body).encode(), headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
