"""End-to-end batch jobs. Each reads its inputs, writes its outputs into a deployment and returns its main result."""
