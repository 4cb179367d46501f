"""Plans: end-to-end jobs (read, compute, write, read back), the versioned receipts
table for merges and incremental runs, and every job as a function of a data folder."""
