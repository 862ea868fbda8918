"""Tests for LLM prompts and API calls. All prompts, responses, URLs and API keys are fake."""

import io
import json
import urllib.request
from pathlib import Path
from urllib.error import HTTPError

import pytest
from matinee.sources import language_model
from matinee.sources.language_model import ModelAccessError, PromptRejectedError
from tests.support import settings

RECOMMENDATIONS_SCHEMA = "user_id bigint, movie_id bigint, model_used string"
PROMPTS_SCHEMA = "id bigint, prompt string"


def make_recording_client(log_dir: Path):
    """Return a fake client that records calls in one file per prompt and simulates the failure the prompt names."""

    def client(prompt: str):
        with (log_dir / prompt).open("a") as call_log:
            call_log.write(".")
            is_first_call = call_log.tell() == 1
        if prompt == "down" or (prompt == "flaky" and is_first_call):
            raise TimeoutError
        if prompt.startswith(("refused", "locked")):
            raise PromptRejectedError if prompt == "refused" else ModelAccessError
        return {"not": "text"} if prompt == "odd" else prompt.upper()

    log_dir.mkdir()
    client.name, client.calls_per_task = "made-up-model", 1
    return client


def count_calls(log_dir: Path) -> dict[str, int]:
    return {path.name: len(path.read_text()) for path in log_dir.iterdir()}


@pytest.mark.parametrize(
    ("status", "error"),
    [
        (400, PromptRejectedError),
        (401, ModelAccessError),
        (429, HTTPError),
        (503, HTTPError),
    ],
)
def test_only_transient_errors_are_retryable(monkeypatch, status, error):
    def raise_http_error(request, timeout):
        raise HTTPError(request.full_url, status, "Failed", None, None)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    with pytest.raises(error):
        language_model.ChatEndpoint("https://chat.invalid", "made-up-model")("Why?")
    with pytest.raises(ModelAccessError, match="ABSENT_KEY"):
        language_model.ChatEndpoint(
            "https://chat.invalid", "made-up-model", "ABSENT_KEY"
        )("Why?")


def test_configured_client_sends_chat_request(spark, monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": "Because."}}]})
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("CHAT_KEY", "made-up-key")
    endpoint_config = {
        language_model.URL_SETTING: "https://chat.invalid/v1/chat/completions",
        language_model.MODEL_SETTING: "made-up-model",
        language_model.KEY_VARIABLE_SETTING: "CHAT_KEY",
    }
    with settings(spark, endpoint_config):
        client = language_model.get_configured_client(spark)
    assert client("Why?") == "Because."
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(sent_requests[0].data)["messages"] == [
        {"role": "user", "content": "Why?"}
    ]
    assert "made-up-key" not in repr(client)
