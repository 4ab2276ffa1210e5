"""Column expressions shared by the jobs: UTC periods, money, parsing and wallet pairs."""
