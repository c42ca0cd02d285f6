"""Generic DataFrame operators: row-order rules and dense ids, merges, expectations, reports."""
