"""DataFrame to DataFrame operators: lines, roles, signs, labels, reports and audits."""
