"""Operations that update balances and statuses: payments, fines, awards, edits, billing and period close."""
