"""Cloud cost: billing, workload resource requests and utilization."""
