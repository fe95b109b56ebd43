"""Column expressions shared by the jobs: text rules, placeholder filling, score decoding."""
