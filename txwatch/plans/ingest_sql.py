"""DuckDB reference query for `validate_transactions`."""

INVALID_TRANSACTIONS = """
SELECT seq, id, concat_ws(',',
    if(id IS NULL, 'id', NULL), if(user_id IS NULL, 'user_id', NULL), if(receiver IS NULL, 'receiver', NULL),
    if(isfinite(amount), NULL, 'amount'), if(created_at IS NULL, 'created_at', NULL),
    if(card_type IS NULL, 'card_type', NULL)) AS bad_fields
FROM card_transactions WHERE bad_fields <> ''"""
