"""Column expressions: tokenizing, strict event-time parsing, UTC text and bucket paths, record text forms."""
