"""Prepare text for language-model training: filter, deduplicate, decontaminate, tokenise and shard a corpus."""
