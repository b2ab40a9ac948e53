"""Column expressions shared by the warehouse jobs: text, parsing, JSON, keys, rules, money."""
