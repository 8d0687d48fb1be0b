"""Pseudonymize personal data (PII) with keyed surrogates that preserve type, gender, script and format."""

from tapledger.llm.pii.rewriting import replace_personal_data

__all__ = ["replace_personal_data"]
