-- One row with the patterns for a Unicode digit and for a word between white space.
SELECT
    '[\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}'
    || '²³¹፩-፱᧚⁰⁴-⁹₀-₉①-⑨⑴-⑼⒈-⒐⓪⓵-⓽⓿❶-❾➀-➈➊-➒'
    || '\x{10A40}-\x{10A43}\x{10E60}-\x{10E68}\x{11052}-\x{1105A}\x{1F100}-\x{1F10A}]' AS a_digit,
    '[^\t-\r\x1c-\x1f\x85\p{Z}]+' AS a_word
