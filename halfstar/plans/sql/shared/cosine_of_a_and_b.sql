round(sum(a.z * b.z) / sqrt(sum(a.z * a.z) * sum(b.z * b.z)), 9) + 0.0
