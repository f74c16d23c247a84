SELECT sample_id, label,
    IF(('0x' || md5('42:' || sample_id)[:8])::BIGINT < 0.2 * 2 ^ 32, 'test', 'train') AS split
FROM wine_samples
