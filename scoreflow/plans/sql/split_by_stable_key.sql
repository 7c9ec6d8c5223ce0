WITH $graded
SELECT colour, sample_id, label,
       if(('0x' || md5(colour || ':' || sample_id)[:2])::INTEGER < 205, 'train', 'test') AS split
FROM graded
