"""Scoring pipeline that produces one prediction report per raw instrument file."""
