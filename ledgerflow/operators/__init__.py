"""Generic DataFrame operators: lookups, ordered prefixes, change frames, rules and audits."""
