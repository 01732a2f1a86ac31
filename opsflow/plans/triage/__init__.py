"""Rule-based and LLM-based triage of pending claims, with reports on the resulting decisions."""
