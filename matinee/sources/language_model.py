"""LLM clients used to generate explanations."""

import json
import os
import urllib.error
import urllib.request
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import SparkSession

URL_SETTING = "spark.matinee.chat.url"
MODEL_SETTING = "spark.matinee.chat.model"
KEY_VARIABLE_SETTING = "spark.matinee.chat.keyVariable"

# HTTP statuses below 500 that can be retried, and those that would fail for every prompt.
RETRYABLE_STATUSES = (408, 409, 429)
ACCESS_ERROR_STATUSES = (401, 403, 404)


class PromptRejectedError(Exception):
    """The model rejected this prompt, and retrying will not help."""


class ModelAccessError(PromptRejectedError):
    """The model is inaccessible for all prompts, for example because the API key is missing."""


class LLMClient(Protocol):
    """Returns the response to a prompt, or raises. Each task makes up to `calls_per_task` concurrent calls."""

    name: str
    calls_per_task: int

    def __call__(self, prompt: str) -> str: ...


@dataclass(frozen=True)
class ChatEndpoint:
    """Client for a hosted chat-completions endpoint.

    `key_variable` names the executors' environment variable that holds the API key, which keeps the key itself out
    of plans, tasks and logs.
    """

    url: str
    name: str
    key_variable: str | None = None
    max_tokens: int = 60
    timeout_seconds: float = 30.0
    calls_per_task: int = 8

    def __call__(self, prompt: str) -> str:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            if self.key_variable not in os.environ:
                raise ModelAccessError(
                    f"The environment variable {self.key_variable} is not set."
                )
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        body = {
            "model": self.name,
            "max_tokens": self.max_tokens,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as error:
            if error.code >= 500 or error.code in RETRYABLE_STATUSES:
                raise
            raise (
                ModelAccessError
                if error.code in ACCESS_ERROR_STATUSES
                else PromptRejectedError
            )(str(error)) from error


def get_configured_client(spark: SparkSession) -> LLMClient | None:
    """Return a client for the endpoint in the session config, or None if none is configured."""
    url = spark.conf.get(URL_SETTING, None)
    if url is None:
        return None
    return ChatEndpoint(
        url, spark.conf.get(MODEL_SETTING), spark.conf.get(KEY_VARIABLE_SETTING, None)
    )
